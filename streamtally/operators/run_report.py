"""Accounts of a batch job: what it read, rejected and returned, counted while the rows pass.

The counts are observed metrics of the job's own writes, so they cost no pass
over the data and always describe the run that produced the output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

REPORT = (
    "job string, rows_read long, records long, copies long, null_keys long, null_values long, rejected long, accepted long, results long"
)


class RunAccount:
    """The account of one run of ``job``: wrap its input, its distinct records and its results, then ``write`` it."""

    def __init__(self, job: str) -> None:
        self._job = job
        self._read, self._records, self._results = Observation(), Observation(), Observation()

    def reading(self, feed: DataFrame) -> DataFrame:
        """``feed``, whose rows (copies included) count as read."""
        return feed.observe(self._read, F.count(F.lit(1)).alias("rows"))

    def keeping(self, records: DataFrame, null_key: Column, null_value: Column, rejected: Column) -> DataFrame:
        """``records``, each of which is one record of the feed."""
        return records.observe(
            self._records,
            F.count(F.lit(1)).alias("records"),
            F.count(F.when(null_key, 1)).alias("null_keys"),
            F.count(F.when(null_value, 1)).alias("null_values"),
            F.count(F.when(rejected, 1)).alias("rejected"),
        )

    def returning(self, results: DataFrame) -> DataFrame:
        """``results``, the rows that the job returns."""
        return results.observe(self._results, F.count(F.lit(1)).alias("rows"))

    def write(self, spark: SparkSession, path: str) -> None:
        """Write the account as a table of one row, once everything wrapped has been written."""
        read = self._read.get.get("rows", 0)
        counts = {name: self._records.get.get(name, 0) for name in ("records", "null_keys", "null_values", "rejected")}
        records, rejected = counts["records"], counts["rejected"]
        row = (
            self._job, read, records, read - records, counts["null_keys"], counts["null_values"], rejected,
            records - rejected, self._results.get.get("rows", 0),
        )
        spark.createDataFrame([row], REPORT).coalesce(1).write.mode("overwrite").parquet(path)
