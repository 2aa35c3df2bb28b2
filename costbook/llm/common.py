"""Helpers that the corpus operators share: Arrow text access, samples and work tables."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costbook.session import checkpoint_dir


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of an Arrow text column and the n + 1 offsets of its rows, without copies."""
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    kind = np.int64 if wide else np.int32
    bounds = np.frombuffer(offsets, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return raw, bounds


def row_blocks(bounds: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Consecutive row ranges of at most `limit` bytes each; a longer row is alone in its range."""
    first = 0
    while first < len(bounds) - 1:
        last = int(np.searchsorted(bounds, bounds[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), len(bounds) - 1)
        yield first, last
        first = last


def bounded_sample(df: DataFrame, key: str, rows: int) -> DataFrame:
    """The `rows` rows whose `key` has the smallest hash: a repeatable, even sample.

    Only keys are sorted to find the largest hash taken; rows that share a key come together.
    """
    place = F.xxhash64(F.col(key))
    smallest = df.select(place.alias("place")).orderBy("place").limit(rows)
    last = smallest.agg(F.max("place")).first()[0]
    return df.where(place <= F.lit(last)) if last is not None else df.limit(0)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    packer = zstandard.ZstdCompressor(level=3)
    for batch in batches:
        data = pa.array([packer.compress(x.as_buffer()) for x in batch.column(1)], pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column(0), data], ["doc_id", "packed"])


def packed(texts: DataFrame) -> DataFrame:
    """Rows (doc_id, text as binary) with the text compressed, so that a shuffle moves less."""
    return texts.mapInArrow(_pack, "doc_id long, packed binary")


def stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write `df` once to the shared work folder and read it back.

    The table outlives its executors, so a lost executor never repeats the work before it.
    """
    path = f"{checkpoint_dir(spark).rstrip('/')}/corpus-work/{name}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
