"""Landing a topic as a table: every record once, judged in the order of its partition.

A topic hands out each partition in offset order, so two numbers per partition
are all the state a feed needs: the highest offset seen tells a new record from
a repeated delivery, after any delay, and the latest record time is the clock
that closes the partition's windows. Spark keeps both in the checkpoint, keyed
by partition. The landed table is narrow and written exactly once; the jobs
aggregate it with further queries, so a body is decoded a single time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery
from pyspark.sql.streaming.readwriter import DataStreamWriter

_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_COUNT_KEYS = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"

#: Clock of a partition in which no record has moved it yet (microseconds).
NO_CLOCK = -(2**63)


#: Records that one pack holds when it leaves the keyed state.
PACK_ROWS = 50_000


def _pack(records: pa.Table | pa.RecordBatch) -> bytes:
    out = pa.BufferOutputStream()
    with pa.ipc.new_stream(out, records.schema, options=pa.ipc.IpcWriteOptions(compression="lz4")) as stream:
        stream.write(records)
    return out.getvalue().to_pybytes()


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each batch as one row per partition: its number and its records."""
    for batch in batches:
        found = batch.column("partition").dictionary_encode("encode")
        packs = [_pack(batch.filter(pc.equal(found.indices, i))) for i in range(len(found.dictionary))]
        yield pa.RecordBatch.from_arrays([found.dictionary, pa.array(packs, pa.binary())], ["partition", "pack"])


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for pack in batch.column("pack"):
            yield from pa.ipc.open_stream(pack.as_buffer())


class FirstDeliveries(StatefulProcessor):
    """Passes on the records of one partition that lie above its highest offset, with the clock before each.

    ``tick`` is the time to which a record moves the clock (``NO_CLOCK``: it
    doesn't). The partition's share of one micro-batch is sorted in memory.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._position = handle.getValueState("position", "high long, clock long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        high, clock = self._position.get() or (-1, NO_CLOCK)
        packs = (pa.ipc.open_stream(pack).read_all() for part in rows for pack in part["pack"])
        batch = pa.concat_tables([records.filter(pc.greater(records["offset"], high)) for records in packs])
        if not batch.num_rows:
            return
        offsets, first = np.unique(batch["offset"].to_numpy(), return_index=True)
        new = batch.take(pa.array(first))
        clocks = np.maximum.accumulate(np.concatenate([[clock], new["tick"].to_numpy()]))
        self._position.update((int(offsets[-1]), int(clocks[-1])))
        new = new.drop_columns("tick").append_column("clock", pa.array(clocks[:-1]))
        for at in range(0, new.num_rows, PACK_ROWS):
            yield pd.DataFrame({"pack": [_pack(new.slice(at, PACK_ROWS))]})

    def close(self) -> None:
        pass


def first_deliveries(records: DataFrame, tick: Column | None = None) -> DataFrame:
    """Each record of a stream once, with ``clock``: the latest ``tick`` (microseconds) at lower offsets of its partition.

    A micro-batch's records of one partition meet in one task, as they do
    when the topic is read; bound them by the source's batch size. Spark
    hands keyed state to Python row by row, so records travel in packs. A
    topic has few partitions, so the packs are dealt out again afterwards:
    what follows runs on all cores.
    """
    tick = F.coalesce(tick if tick is not None else F.lit(None).cast("long"), F.lit(NO_CLOCK))
    schema = T.StructType([*records.schema.fields, T.StructField("clock", T.LongType())])
    packs = records.withColumn("tick", tick).mapInArrow(_packed, "partition int, pack binary")
    new = packs.groupBy("partition").transformWithStateInPandas(FirstDeliveries(), "pack binary", "Append", "None")
    return new.repartition(records.sparkSession.sparkContext.defaultParallelism).mapInArrow(_unpacked, schema)


def spread(stream: DataFrame) -> DataFrame:
    """The records of a stream dealt evenly over all cores, for costly work on each.

    A topic is read by one task per partition, a file by one per row group,
    and these are few or of unequal size.
    """
    return stream.repartition(stream.sparkSession.sparkContext.defaultParallelism, "partition", "offset")


def start_query(
    rows: DataFrame, writer: DataStreamWriter, checkpoint_dir: str, available_now: bool, processing_time: str
) -> StreamingQuery:
    """Start the query that ``writer`` describes over ``rows``.

    Keyed state needs the RocksDB store. A query reads the setting while it
    starts up in the background, so the session keeps it for later queries.
    To report how many keys it holds, the store looks up each key once more
    when it is written or dropped; it does so only if the session asks for it.
    """
    conf = rows.sparkSession.conf
    conf.set(_PROVIDER, _ROCKSDB)
    if conf.get(_COUNT_KEYS, None) is None:
        conf.set(_COUNT_KEYS, "false")
    timed = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return timed.option("checkpointLocation", checkpoint_dir).start()


def land(records: DataFrame, path: str, checkpoint_dir: str, available_now: bool, processing_time: str) -> StreamingQuery:
    """Write ``records`` below ``path``, partitioned by their ``outcome``, each exactly once.

    ``path`` belongs to one checkpoint. With ``available_now`` this returns
    when everything available has been landed.
    """
    writer = records.writeStream.format("parquet").option("path", path).partitionBy("outcome")
    query = start_query(records, writer, checkpoint_dir, available_now, processing_time)
    if available_now:
        query.awaitTermination()
    return query


def landed_stream(spark: SparkSession, path: str, schema: T.StructType | str, files_per_batch: int | None = None) -> DataFrame:
    """A landed table read as a stream."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)
