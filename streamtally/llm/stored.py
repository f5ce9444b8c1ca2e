"""Intermediate tables of the text-corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame

from streamtally.sources.sinks import new_work_dir


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to a Parquet table in the shared work folder, and read from there.

    A checkpoint keeps the size that the planner guessed for its plan. In a
    loop of joins each guess is the product of the ones before, until the
    number itself fills the driver's memory. A table has its true size, which
    also lets small ones be broadcast from the start.
    """
    path = new_work_dir(df.sparkSession, "stored")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
