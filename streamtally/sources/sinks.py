"""Outputs: keyed text records, tables and per-batch folders.

Keyed records (``key``, ``value``) are what a topic consumer sees. They go to
a Parquet folder by default or to Kafka when a bootstrap address is given.
Streaming jobs write each micro-batch into its own ``batch_id=N`` folder in
overwrite mode, so a batch that is run again after a failure replaces its own
output instead of adding to it, and then append the batch id to a commit
table; readers only trust batches listed there.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMITS = "_commits"


def work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Jobs put their outputs and streaming checkpoints below it unless given
    explicit paths. On a cluster it must be set by whoever runs the session;
    only a local-mode session without one gets a fresh local folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "No output folder given and spark.checkpoint.dir is unset: "
                "set it to a folder every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="streamtally-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder, with its lineage cut.

    Used where one expensive input (decoded, deduplicated records) feeds
    several branches of a plan: every branch then scans the written rows
    instead of decoding and shuffling the source again, and a lost executor
    costs a re-read, not a recomputation from the source.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of job ``name`` below the shared work root."""
    return f"{work_root(spark)}/streamtally/{name}/{uuid.uuid4().hex}"


def write_keyed_records(
    records: DataFrame,
    path: str | None = None,
    kafka_servers: str | None = None,
    topic: str | None = None,
) -> None:
    """Publish (key, value) records to a Parquet folder or a Kafka topic."""
    out = records.select(F.col("key").cast("string"), F.col("value").cast("string"))
    if kafka_servers:
        (
            out.write.format("kafka")
            .option("kafka.bootstrap.servers", kafka_servers)
            .option("topic", topic)
            .save()
        )
    else:
        out.write.mode("overwrite").parquet(path)


def read_if_there(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame | None:
    """A Parquet table, or None if nothing has been written there; any other error is raised."""
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch to its own folder and record it as committed.

    Overwriting ``batch_id=N`` makes a re-run of the batch idempotent. The
    commit row is written after the data, so a reader that only takes
    committed batches never sees a half-written one.
    """
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
    spark = df.sparkSession
    spark.createDataFrame([(batch_id,)], "batch_id long").write.mode("append").parquet(f"{path}/{COMMITS}")


def read_committed_batches(
    spark: SparkSession, path: str, schema: T.StructType, after: int | None = None
) -> DataFrame:
    """Committed batch outputs below ``path`` (those above ``after``), with ``batch_id``.

    The commit table grows by one row per batch, so it is joined like any
    table; adaptive execution broadcasts it while it is small.
    """
    full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
    commits = read_if_there(spark, f"{path}/{COMMITS}", "batch_id long")
    if commits is None:
        return spark.createDataFrame([], full)
    data = spark.read.schema(full).option("basePath", path).parquet(f"{path}/batch_id=*")
    if after is not None:
        commits = commits.where(F.col("batch_id") > after)
        data = data.where(F.col("batch_id") > after)
    return data.join(commits.distinct(), "batch_id", "left_semi")


COMPACTIONS = "_compactions"


def _latest_per_key(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The row of each key's highest batch; a batch has one row per key.

    Each column is aggregated by itself, so the columns that a reader leaves
    out are never read, and numbers alone need no sort.
    """
    others = [c for c in rows.columns if c not in keys and c != "batch_id"]
    latest = [F.max_by(c, "batch_id").alias(c) for c in others]
    return rows.groupBy(*keys).agg(*latest, F.max("batch_id").alias("batch_id"))


def read_latest(spark: SparkSession, path: str, schema: T.StructType, keys: list[str]) -> DataFrame:
    """The latest row per key over a job's committed batches, with its ``batch_id``.

    Reads the newest compaction (if any) and only the batches committed
    after it, so the cost follows the keys, not the length of the history.
    """
    done = read_if_there(spark, f"{path}/{COMPACTIONS}", "upto long")
    upto = None if done is None else done.agg(F.max("upto")).first()[0]
    batches = read_committed_batches(spark, path, schema, after=upto)
    if upto is None:
        return _latest_per_key(batches, keys)
    full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
    base = spark.read.schema(full).parquet(f"{path}/_compacted/upto={upto}")
    return _latest_per_key(base.unionByName(batches), keys)


def compact_batches(spark: SparkSession, path: str, schema: T.StructType, keys: list[str]) -> int | None:
    """Fold the committed batches of a job's output into one latest-per-key table.

    Writes ``_compacted/upto=N`` (N being the last batch folded in), then
    records N in the compaction table; readers switch to it only after that
    record exists. Batch folders are left in place. Returns N, or None when
    nothing has been committed.
    """
    latest = read_latest(spark, path, schema, keys)
    upto = latest.agg(F.max("batch_id")).first()[0]
    if upto is None:
        return None
    latest.write.mode("overwrite").parquet(f"{path}/_compacted/upto={upto}")
    spark.createDataFrame([(upto,)], "upto long").write.mode("append").parquet(f"{path}/{COMPACTIONS}")
    return upto
