"""Removal of repeated lines, found as overlapping windows of three lines.

A single line may repeat by chance; three lines in a row rarely do. Every three consecutive
lines are hashed, the first place of each hash is found across the corpus, and the lines
that any later occurrence covers are removed. Only first places travel back to the documents:
a window that is not among them is a repeat. So a window that a third of all documents hold
costs no more than one that occurs once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WINDOW = 3


def _windows(lines: list[str]) -> list[int]:
    """First lines of all windows that hold any text besides white space."""
    filled = np.array([bool(x.strip()) for x in lines], np.int64)
    return np.flatnonzero(np.convolve(filled, np.ones(WINDOW, np.int64), "valid")).tolist() if len(lines) >= WINDOW else []


def _hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (doc_id, text) to the 128-bit hash and first line of every window."""
    for batch in batches:
        ids, hashes, places = [], [], []
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            lines = text.split("\n")
            at = _windows(lines)
            coded = [x.encode() for x in lines]
            hashes += [hashlib.blake2b(b"\n".join(coded[i : i + WINDOW]), digest_size=16).digest() for i in at]
            places += at
            ids += [doc_id] * len(at)
        keys = np.frombuffer(b"".join(hashes), np.int64).reshape(-1, 2)
        columns = [pa.array(np.ascontiguousarray(keys[:, 0])), pa.array(np.ascontiguousarray(keys[:, 1]))]
        yield pa.RecordBatch.from_arrays(
            [*columns, pa.array(ids, pa.int64()), pa.array(places, pa.int32())], ["high", "low", "doc_id", "line"]
        )


def dedupe_lines(docs: DataFrame) -> DataFrame:
    """`docs` with the lines of repeated windows taken out of `text`, and n_removed, their number.

    A window of three lines repeats if the same three lines start earlier: in a document with
    a smaller doc_id, or further up in the same one. Documents of fewer than three lines and
    windows of white space alone have no repeats. A null text stays null; a text whose lines
    all go becomes empty. doc_id must be unique; a column n_removed of `docs` is replaced.
    """
    docs = docs.drop("n_removed")
    first = "first"
    while first in docs.columns:
        first += "_"
    names = [*docs.columns, first]
    at = names.index("text")
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    firsts = (
        texts.mapInArrow(_hash_windows, "high long, low long, doc_id long, line int")
        .groupBy("high", "low")
        .agg(F.min(F.struct("doc_id", "line")).alias("first"))
        .groupBy("first.doc_id")
        .agg(F.collect_list("first.line").alias(first))
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, removed = [], []
            for text, places in zip(batch.column(at).to_pylist(), batch.column(len(names) - 1), strict=True):
                lines = (text or "").split("\n")
                kept = np.ones(len(lines), bool)
                own = places.values.to_numpy() if places.is_valid else []
                for i in np.setdiff1d(_windows(lines), own).astype(int):
                    kept[i : i + WINDOW] = False
                removed.append(int((~kept).sum()))
                texts.append("\n".join(x for x, k in zip(lines, kept, strict=True) if k) if removed[-1] else text)
            columns = batch.columns[:-1]
            columns[at] = pa.array(texts, batch.schema.field(at).type)
            yield pa.RecordBatch.from_arrays([*columns, pa.array(removed, pa.int64())], [*names[:-1], "n_removed"])

    schema = docs.withColumn("n_removed", F.lit(0).cast("long")).schema
    return docs.join(firsts, "doc_id", "left").select(*names).mapInArrow(run, schema)


def deduped_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All `documents` without their repeated lines."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return dedupe_lines(docs.select("doc_id", "text")).select("doc_id", "n_removed", "text")
