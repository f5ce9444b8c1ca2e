"""Evaluating costly per-row expressions once.

Catalyst may copy a derived column's expression into every place that uses
it (when it collapses projections or pushes a filter down), so a JSON parse
or a regular-expression split referenced five times runs five times. Making
the values the output of a one-row ``inline`` generator prevents that: later
expressions refer to the generator's output columns, which cannot be
inlined back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """``df`` with the given columns added, each computed once per row (no row added or dropped)."""
    packed = F.struct(*[c.alias(name) for name, c in columns.items()])
    return df.select("*", F.inline(F.array(packed)))
