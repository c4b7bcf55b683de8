"""Utilities for shuffling one small record per word of a corpus and cleaning up shuffle files."""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from gainsmith.llm.arrays import mix64
from gainsmith.workspace import materialize, get_task_count

PACKET_SCHEMA = "route long, payload binary"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MAX_BROADCAST_BYTES = 32 << 20
_RECORDS_PER_BUCKET = 600_000
_RECORDS_PER_CHUNK = 1_000_000
_BUCKETS_PER_TASK = 16


def stored(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared storage and have Spark delete its upstream shuffle files.

    Those files would otherwise remain until the next JVM garbage collection, so disk usage would
    accumulate across successive steps.
    """
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(rows)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def with_join_hint(df: DataFrame, row_bytes: Column) -> DataFrame:
    """Add a join strategy hint to a materialized DataFrame that joins a much larger text table.

    If its measured size is small enough, it is broadcast to avoid shuffling the texts.
    Otherwise a shuffle hash join is used, which shuffles both sides but avoids sorting the texts.
    """
    total_bytes = df.select(F.sum(row_bytes)).first()[0] or 0
    return df.hint(
        "broadcast" if total_bytes <= _MAX_BROADCAST_BYTES else "shuffle_hash"
    )


def choose_bucket_count(spark: SparkSession, records: int) -> int:
    """Return a hash bucket count that keeps every core busy and fits each bucket in memory."""
    return max(2 * get_task_count(spark), math.ceil(records / _RECORDS_PER_BUCKET))


def compress(values: np.ndarray) -> bytes:
    """Byte-shuffle and compress fixed-width values, so unused bytes take almost no space."""
    byte_planes = values.view(np.uint8).reshape(len(values), values.itemsize).T
    return zstandard.compress(np.ascontiguousarray(byte_planes).ravel(), 1)


def decompress(payload: bytes, dtype: np.dtype) -> np.ndarray:
    """Decode a payload produced by :func:`compress` into the original values."""
    byte_planes = np.frombuffer(zstandard.decompress(payload), np.uint8).reshape(
        dtype.itemsize, -1
    )
    return np.ascontiguousarray(byte_planes.T).ravel().view(dtype)


@dataclass(frozen=True)
class Packets:
    """Codec for shuffling small records in compressed packets instead of one row per record.

    A Spark row costs several times the space and time of such a record. Each record has a
    ``target`` bucket, of which there are about ``targets``. To keep packets large, a task splits
    its records at most ``fan_out`` ways; any more targets require intermediate shuffle hops.
    """

    fields: tuple[tuple[str, str], ...]
    targets: int
    fan_out: int = 16_384

    @property
    def dtype(self) -> np.dtype:
        """The structured dtype of a record."""
        return np.dtype([("target", "i8"), *self.fields])

    def records(self, target: np.ndarray, **fields: np.ndarray | int) -> np.ndarray:
        """Build a record array from columns. Omitted fields default to zero."""
        records = np.zeros(len(target), self.dtype)
        for name, values in {"target": target, **fields}.items():
            records[name] = values
        return records

    def relay_routes(self, hop: int) -> int | None:
        """Return the number of routes for a hop, or None if it reaches the targets directly."""
        num_routes = self.fan_out ** (hop + 1)
        return num_routes if num_routes < self.targets else None

    def pack(self, records: np.ndarray, hop: int = 0) -> pa.RecordBatch:
        """Pack records into :data:`PACKET_SCHEMA` rows, one per route."""
        routes = np.ascontiguousarray(records["target"])
        if num_routes := self.relay_routes(hop):
            routes = (mix64(routes) % np.uint64(num_routes)).view(np.int64)
        encoded = pa.array(routes).dictionary_encode()
        codes = encoded.indices.to_numpy().astype(
            np.min_scalar_type(len(encoded.dictionary))
        )
        sorted_records = records.take(np.argsort(codes, kind="stable"))
        parts = np.split(sorted_records, np.cumsum(np.bincount(codes)))[:-1]
        payloads = pa.array([compress(part) for part in parts], pa.binary())
        return pa.record_batch({"route": encoded.dictionary, "payload": payloads})

    def joined(self, parts: list[np.ndarray]) -> np.ndarray:
        """Concatenate record arrays."""
        return np.frombuffer(b"".join(parts), self.dtype)

    def chunks(self, batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
        """Unpack packet rows and yield their records in chunks of about a million."""
        dtype, buffer, count = self.dtype, [], 0
        for payload in (payload for batch in batches for payload in batch["payload"]):
            buffer.append(decompress(payload.as_py(), dtype))
            if (count := count + len(buffer[-1])) >= _RECORDS_PER_CHUNK:
                yield self.joined(buffer)
                buffer, count = [], 0
        if buffer:
            yield self.joined(buffer)

    def unpack(self, packets: pa.Table) -> np.ndarray:
        """Unpack packet rows into a single record array."""
        return self.joined(list(self.chunks(packets.to_batches())))


def _shuffle_hop(
    rows: DataFrame, codec: Packets, hop: int, num_lanes: int
) -> DataFrame:
    """Merge each route's packets in bucket-sized lanes and repack them for the next hop.

    The lane is a salt derived from the source partition id, so a record follows the same path
    when a failed task is retried.
    """

    def repack(group: pa.Table) -> pa.Table:
        return pa.table(codec.pack(codec.unpack(group), hop + 1))

    salted_df = rows.withColumn("lane", F.spark_partition_id() % num_lanes)
    return salted_df.groupBy("route", "lane").applyInArrow(repack, PACKET_SCHEMA)


def route_packets(rows: DataFrame, codec: Packets) -> DataFrame:
    """Shuffle packets through intermediate hops until each ``route`` equals its records' target."""
    hop = 0
    while num_routes := codec.relay_routes(hop):
        rows = _shuffle_hop(rows, codec, hop, math.ceil(codec.targets / num_routes))
        hop += 1
    return rows


def group_by_target(rows: DataFrame, codec: Packets) -> GroupedData:
    """Group packet rows so that each group contains exactly the records of one target."""
    num_partitions = max(
        get_task_count(rows.sparkSession), codec.targets // _BUCKETS_PER_TASK
    )
    return (
        route_packets(rows, codec).repartition(num_partitions, "route").groupBy("route")
    )
