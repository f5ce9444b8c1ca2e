"""Running (cumulative) aggregates per key that stay balanced when one key is huge.

A plain ``Window.partitionBy(key).orderBy(...)`` sends every row of a key to
one task; when a single user or station holds a large share of a feed, that
task holds it too. Here all rows are range-partitioned by key and order, which
cuts them into slices of about equal row counts whatever the keys and values
are, and the slice number is written down once:

1. One window per (key, slice) gives the running values inside a slice.
2. Only the first key of a slice can have begun in an earlier one. The totals
   of its earlier slices, one row per slice at most, are broadcast and added.

A caller that can tell the slice of a row from the row itself says so with
``sliced_by``; then no range partitioning comes first and the rows move once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamtally.sources.sinks import checkpointed


def _key_match(left: DataFrame, right: DataFrame, keys: list[str], prefix: str) -> Column:
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[f"{prefix}{k}"]) for k in keys])


def _sliced(df: DataFrame, keys: list[str], order: list[str], slices: int | None) -> DataFrame:
    ranges = [slices] if slices else []
    return checkpointed(df.repartitionByRange(*ranges, *keys, *order).withColumn("_slice", F.spark_partition_id()))


def running_aggregate(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    sums: dict[str, str] | None = None,
    maxes: dict[str, str] | None = None,
    previous: dict[str, str] | None = None,
    include_current: bool = True,
    slices: int | None = None,
    sliced_by: str | None = None,
) -> DataFrame:
    """Add running sums and maxima per key in ``order``.

    ``sums`` and ``maxes`` map an input column to the output column name.
    With ``include_current`` the running value covers the row itself,
    otherwise only the rows strictly before it (null or 0 when there are
    none). ``previous`` maps a column to the name of its value on the
    preceding row of the same key (null on the first). ``order`` must be a
    total order within a key. All input columns are kept. ``slices`` is the
    number of slices, by default that of the session's shuffle partitions; 0
    says that no key has too many rows for one task, so none is sliced.
    ``sliced_by`` names a column that numbers the slices of a key in ``order``.
    """
    sums = sums or {}
    maxes = maxes or {}
    previous = previous or {}
    end = Window.currentRow if include_current else -1
    if slices == 0:
        ordered = Window.partitionBy(*keys).orderBy(*order)
        w = ordered.rowsBetween(Window.unboundedPreceding, end)
        return df.withColumns(
            {dst: F.coalesce(F.sum(src).over(w), F.lit(0)) for src, dst in sums.items()}
            | {dst: F.max(src).over(w) for src, dst in maxes.items()}
            | {dst: F.lag(src).over(ordered) for src, dst in previous.items()}
        )
    sliced = df.withColumn("_slice", F.col(sliced_by)) if sliced_by else _sliced(df, keys, order, slices)

    w = Window.partitionBy(*keys, "_slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, end)
    local = sliced
    for src, dst in sums.items():
        local = local.withColumn(f"_l_{dst}", F.sum(src).over(w))
    for src, dst in maxes.items():
        local = local.withColumn(f"_l_{dst}", F.max(src).over(w))
    ordered = Window.partitionBy(*keys, "_slice").orderBy(*order)
    for src, dst in previous.items():
        local = local.withColumn(f"_l_{dst}", F.lag(src).over(ordered))
        local = local.withColumn(f"_first_{dst}", F.row_number().over(ordered) == 1)
    if sliced_by:
        # Kept as the windows leave them, so that the totals don't move the rows again.
        local = sliced = checkpointed(local)

    position = F.struct(*order)
    totals = sliced.groupBy(*keys, "_slice").agg(
        *[F.sum(src).alias(f"_t_{dst}") for src, dst in sums.items()],
        *[F.max(src).alias(f"_t_{dst}") for src, dst in maxes.items()],
        *[F.max_by(F.struct(F.col(src).alias("v")), position).alias(f"_t_{dst}") for src, dst in previous.items()],
    )
    before = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    prefix = totals.withColumn("_part", F.row_number().over(Window.partitionBy(*keys).orderBy("_slice"))).select(
        "_part",
        *[F.col(k).alias(f"_p_{k}") for k in keys],
        F.col("_slice").alias("_p_slice"),
        *[F.sum(f"_t_{dst}").over(before).alias(f"_p_{dst}") for dst in sums.values()],
        *[F.max(f"_t_{dst}").over(before).alias(f"_p_{dst}") for dst in maxes.values()],
        *[F.last(f"_t_{dst}", ignorenulls=True).over(before)["v"].alias(f"_p_{dst}") for dst in previous.values()],
    )
    continued = prefix.where("_part > 1").drop("_part")
    cond = _key_match(local, continued, keys, "_p_") & (local["_slice"] == continued["_p_slice"])
    out = local.join(F.broadcast(continued), cond, "left")
    for dst in sums.values():
        out = out.withColumn(dst, F.coalesce(F.col(f"_l_{dst}"), F.lit(0)) + F.coalesce(F.col(f"_p_{dst}"), F.lit(0)))
    for dst in maxes.values():
        out = out.withColumn(dst, F.greatest(F.col(f"_l_{dst}"), F.col(f"_p_{dst}")))
    for dst in previous.values():
        out = out.withColumn(dst, F.when(F.col(f"_first_{dst}"), F.col(f"_p_{dst}")).otherwise(F.col(f"_l_{dst}")))
    every = [*sums.values(), *maxes.values(), *previous.values()]
    drop = ["_slice", "_p_slice", *[f"_p_{k}" for k in keys]]
    drop += [f"_l_{d}" for d in every] + [f"_p_{d}" for d in every] + [f"_first_{d}" for d in previous.values()]
    return out.drop(*drop)
