"""Random sharding of a table by a two-pass external shuffle.

The first pass scatters rows evenly over buckets that fit in a task's memory,
by a seeded hash of each row's place in the input; the second shuffles each
bucket in memory (Fisher-Yates) and writes it. Bucket after bucket, the
written rows are one random order of the table, and shards are equal cuts of
that order: their row counts differ by one at most.

Every row counts, whatever it holds: equal rows, null keys and empty texts are
scattered like all others. An empty table gives no rows. The place of a row is
only stable for inputs that are read in the same order again, such as files;
checkpoint other inputs first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamtally.sources.sinks import new_work_dir

BUCKET_BYTES = 32 * 1024 * 1024


def shuffle_into_shards(
    df: DataFrame, shards: int = 16, seed: int = 0, bucket_bytes: int = BUCKET_BYTES, path: str | None = None
) -> DataFrame:
    """(row, shard, slot): all columns of ``df`` in ``row``, its shard and gapless position there.

    The shuffled buckets are written below ``path`` (by default a new folder
    below the session's checkpoint folder) and read back.
    """
    spark = df.sparkSession
    texts = [F.coalesce(F.octet_length(f.name), F.lit(0)) for f in df.schema if isinstance(f.dataType, (T.StringType, T.BinaryType))]
    row_bytes = sum(texts, F.lit(16 * len(df.columns))).cast("long")
    buckets = 1 + (df.agg(F.sum(row_bytes)).first()[0] or 0) // bucket_bytes

    place = F.xxhash64(F.lit(seed), F.monotonically_increasing_id())
    scattered = df.select(F.struct(*[df[c] for c in df.columns]).alias("row"), F.pmod(place, F.lit(buckets)).alias("bucket"))
    gathered = scattered.repartition(buckets, "bucket").groupBy("bucket").agg(F.collect_list("row").alias("rows"))
    shuffled = gathered.select("bucket", F.posexplode(F.shuffle("rows", seed)).alias("position", "row"))
    path = path or new_work_dir(spark, "shards")
    shuffled.write.parquet(path)

    written = spark.read.schema(shuffled.schema).parquet(path)
    counts = written.groupBy("bucket").agg(F.count("*").alias("rows")).collect()  # one row per bucket
    total, start, starts = sum(x.rows for x in counts), 0, []
    for x in sorted(counts, key=lambda x: x.bucket):
        starts.append((x.bucket, start))
        start += x.rows
    offsets = spark.createDataFrame(starts, "bucket long, start long")
    order = F.col("start") + F.col("position")
    shard = F.expr(f"({shards}L * order) div {max(total, 1)}L")
    first = F.expr(f"(shard * {total}L + {shards - 1}L) div {shards}L")
    return (
        written.join(F.broadcast(offsets), "bucket")
        .select("row", order.alias("order"))
        .withColumn("shard", shard)
        .select("row", F.col("shard").cast("int"), (F.col("order") - first).alias("slot"))
    )
