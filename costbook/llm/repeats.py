"""Exact removal of byte passages that already start earlier in the corpus.

A passage is any run of `LENGTH` bytes. A suffix for every byte would move a hundred times
the corpus, so the suffix array is sparse and built in two levels:

1. Each window of LENGTH bytes picks its smallest hashed gram as anchor. The choice depends
   on the window's bytes alone, so equal windows pick equal anchors. Consecutive windows
   with one anchor form a run, and only runs are sorted: by anchor gram, then by tokens
   (fingerprints) of the bytes they cover, then by position. Every run that follows an equal
   one is a repeat as a whole.
2. A run that comes first may still share single windows with a different run, but only if
   both have the same anchor gram. The windows of just those runs are compared one by one.

Sampled splitters range-partition the suffixes by their leading tokens and then by position,
so a passage that fills a third of the corpus is spread over many buckets. Each bucket is
sorted by a multikey quicksort; what its first and last groups share with other buckets is
settled by comparing the buckets' boundary rows. Windows count as equal if their anchors
and 64-bit fingerprints are equal.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from costbook.llm.common import packed, row_blocks, stored, text_bytes

LENGTH = 100
GRAM = 37
BLOCK_BYTES = 2 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_TABLE = np.random.default_rng(20_240_601).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOW = np.uint64((1 << 24) - 1)


def _power(n: int) -> np.uint64:
    return np.uint64(pow(_BASE, n, 1 << 64))


def _ladder(data: np.ndarray) -> dict[int, np.ndarray]:
    """Polynomial hashes of the 1, 2, 4 ... 64 bytes from each position (shorter at the end)."""
    level, hashes = _TABLE[data], {}
    size = 1
    while True:
        hashes[size] = level
        if size == 64 or len(level) <= size:
            return hashes
        level = level[:-size] * _power(size) + level[size:]
        size *= 2


def _runs(data: np.ndarray, ends: np.ndarray):
    """First and last window starts of every run, the runs' anchor hashes, and the hash ladder.

    `ends` are the byte ends of the documents in `data`; no window crosses them.
    """
    none = np.empty(0, np.int64)
    if len(data) < LENGTH:
        return none, none, np.empty(0, np.uint64), {}
    h = _ladder(data)
    n = len(data) - GRAM + 1
    gram = (h[32][:n] * _power(4) + h[4][32 : 32 + n]) * _power(1) + h[1][36 : 36 + n]
    gram ^= gram >> np.uint64(31)
    gram *= np.uint64(0xD6E8FEB86659FD93)
    low = (gram & ~_LOW) | np.arange(n, dtype=np.uint64)
    span = 1
    while span < LENGTH - GRAM + 1:
        low = np.minimum(low[:-span], low[span:])
        span *= 2
    inside = np.ones(len(low), bool)
    for end in ends:
        inside[max(0, end - LENGTH + 1) : end] = False
    starts = np.concatenate(([0], ends[:-1]))
    for start, end in zip(starts, ends, strict=True):
        if end - start < LENGTH:
            inside[start:end] = False
    change = np.empty(len(low) + 1, bool)
    change[0] = change[-1] = True
    change[1:-1] = (low[1:] != low[:-1]) | (inside[1:] != inside[:-1])
    first = np.flatnonzero(change[:-1] & inside)
    last = np.flatnonzero(change[1:] & inside)
    return first, last, low[first] >> np.uint64(24), h


def _fingerprint(h: dict[int, np.ndarray], at: np.ndarray) -> np.ndarray:
    """Hash of the LENGTH bytes from each position."""
    mixed = h[64][at] * _power(LENGTH) + h[64][at + LENGTH - 64]
    return mixed ^ (mixed >> np.uint64(29))


def _blocks(raw: np.ndarray, bounds: np.ndarray):
    """Byte blocks with their rows; a document longer than a block comes in overlapping parts.

    Yields (bytes, ends, first row, offset in the document of a part).
    """
    for i, j in row_blocks(bounds, BLOCK_BYTES):
        begin, end = bounds[i], bounds[j]
        if end - begin <= BLOCK_BYTES:
            yield raw[begin:end], bounds[i + 1 : j + 1] - begin, i, 0
            continue
        for part in range(begin, max(begin + 1, end - LENGTH + 1), BLOCK_BYTES):
            stop = min(end, part + BLOCK_BYTES + LENGTH - 1)
            yield raw[part:stop], np.array([stop - part]), i, part - begin


def multikey_order(keys: list[np.ndarray]) -> np.ndarray:
    """Row order by all `keys`: sorts by the first, then only the rows still tied by the next."""
    order = np.argsort(keys[0])
    lead = keys[0][order]
    tied = lead[1:] == lead[:-1]
    for key in keys[1:]:
        if not tied.any():
            break
        group = np.concatenate(([0], np.cumsum(~tied)))
        rows = np.flatnonzero(np.concatenate(([False], tied)) | np.concatenate((tied, [False])))
        order[rows] = order[rows][np.lexsort((key[order[rows]], group[rows]))]
        value = key[order]
        tied &= value[1:] == value[:-1]
    return order


_RUNS = "lead long, token long, doc_id long, at long"
_SORTED = "kind string, lead long, token long, doc_id long, at long"
_WIDTH = 7  # `at` holds a start position and, in its low bits, a number of windows


def _find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (doc_id, text) to one row for each run of windows."""
    for batch in batches:
        ids = batch.column(0).to_numpy()
        raw, bounds = text_bytes(batch.column(1))
        for data, ends, row, skipped in _blocks(raw, bounds):
            first, last, gram, h = _runs(data, ends)
            if not len(first):
                continue
            doc = np.searchsorted(ends, first, side="right")
            begin = np.concatenate(([0], ends))[doc]
            one, two = _fingerprint(h, first), _fingerprint(h, last)
            lead = (gram << np.uint64(24)) | (one >> np.uint64(40))
            at = ((first - begin + skipped) << _WIDTH) | (last - first + 1)
            token = one * np.uint64(_BASE) + two
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (lead.view(np.int64), token.view(np.int64), ids[row + doc], at)],
                ["lead", "token", "doc_id", "at"],
            )


def _whole(batches: Iterator[pa.RecordBatch]) -> pa.Table | None:
    """The rows of one bucket; its size is bounded by the number of shuffle partitions."""
    kept = [b for b in batches if b.num_rows]
    return pa.Table.from_batches(kept) if kept else None


def _sort_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sort one bucket of runs; returns its repeats, shared runs and boundary rows.

    repeat: an equal run comes earlier. shared: the first of its kind, but another kind has
    the same anchor gram. head: the bucket's first run, which may repeat one of an earlier
    bucket. tail: the bucket's last run, for comparison with later heads.
    """
    table = _whole(batches)
    if table is None:
        return
    keys = [table.column(i).to_numpy() for i in range(4)]
    order = multikey_order(keys)
    lead, token, doc, at = (k[order] for k in keys)
    same = np.concatenate(([False], (lead[1:] == lead[:-1]) & (token[1:] == token[:-1])))
    gram = lead >> 24
    kinds = np.flatnonzero(~same)
    alike = gram[kinds][1:] == gram[kinds][:-1]
    shared = np.zeros(len(kinds), bool)
    shared[1:] |= alike
    shared[:-1] |= alike
    shared |= (gram[kinds] == gram[0]) | (gram[kinds] == gram[-1])
    for name, rows in (("repeat", np.flatnonzero(same)), ("shared", kinds[shared][1:]), ("head", [0]), ("tail", [-1])):
        columns = [pa.array(x[rows]) for x in (lead, token, doc, at)]
        yield pa.RecordBatch.from_arrays(
            [pa.array([name] * len(columns[0]), pa.string()), *columns], ["kind", "lead", "token", "doc_id", "at"]
        )


_WINDOWS = "gram long, doc_id long, at long, tags binary"


def _tag_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (doc_id, packed text, shared runs) to one row for each run, with its windows' tags."""
    for batch in batches:
        for doc_id, packed, runs in zip(*(batch.column(i) for i in range(3)), strict=True):
            data = np.frombuffer(zstandard.decompress(packed.as_py()), np.uint8)
            at = np.sort(runs.values.to_numpy())
            out = []
            for part, _, _, skipped in _blocks(data, np.array([0, len(data)])):
                first, last, gram, h = _runs(part, np.array([len(part)]))
                place = ((first + skipped) << _WIDTH) | (last - first + 1)
                wanted = np.flatnonzero(np.isin(place, at))
                for i in wanted:
                    tags = _fingerprint(h, np.arange(first[i], last[i] + 1))
                    out.append((int(gram[i]), doc_id.as_py(), int(place[i]), tags.tobytes()))
            if out:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, t) for x, t in zip(zip(*out, strict=True), (pa.int64(), pa.int64(), pa.int64(), pa.binary()), strict=True)],
                    ["gram", "doc_id", "at", "tags"],
                )


def _sort_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the windows of one bucket of shared runs.

    repeat: an equal window comes earlier in the bucket. open: the first of its kind, but its
    gram is the bucket's first or last, so other buckets may hold equal windows.
    """
    table = _whole(batches)
    if table is None:
        return
    gram, doc, at = (table.column(i).to_numpy() for i in range(3))
    count = at & ((1 << _WIDTH) - 1)
    tags = np.frombuffer(b"".join(table.column(3).to_pylist()), np.int64)
    row = np.repeat(np.arange(len(at)), count)
    place = (at >> _WIDTH)[row] + np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
    edge = (gram == gram.min()) | (gram == gram.max())
    order = multikey_order([gram[row], tags, doc[row], place])
    row, tags, place = row[order], tags[order], place[order]
    same = np.concatenate(([False], (gram[row][1:] == gram[row][:-1]) & (tags[1:] == tags[:-1])))
    for name, rows in (("repeat", np.flatnonzero(same)), ("open", np.flatnonzero(~same & edge[row]))):
        columns = (gram[row[rows]], tags[rows], doc[row[rows]], (place[rows] << _WIDTH) | 1)
        yield pa.RecordBatch.from_arrays(
            [pa.array([name] * len(rows), pa.string()), *(pa.array(x) for x in columns)],
            ["kind", "lead", "token", "doc_id", "at"],
        )


def repeated_passages(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Rows (doc_id, at) that together cover every window of LENGTH bytes that starts earlier too.

    `docs` has doc_id and text; earlier means a smaller doc_id, or the same one and an earlier
    start. `at` is a start byte times 128 plus a number of consecutive windows. Null and short
    texts have no windows.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    runs = texts.mapInArrow(_find_runs, _RUNS)
    ordered = runs.repartitionByRange("lead", "token", "doc_id", "at").mapInArrow(_sort_runs, _SORTED)
    ordered = stored(spark, ordered, "sorted-runs")
    tails = ordered.where("kind = 'tail'").groupBy("lead", "token").agg(F.min(F.struct("doc_id", "at")).alias("before"))
    heads = (
        ordered.where("kind = 'head'")
        .join(tails, ["lead", "token"], "left")
        .withColumn("again", F.coalesce(F.col("before") < F.struct("doc_id", "at"), F.lit(False)))
    )
    shared = ordered.where("kind = 'shared'").select("doc_id", "at").unionAll(heads.where("not again").select("doc_id", "at"))
    windows = (
        packed(texts)
        .join(shared.groupBy("doc_id").agg(F.collect_list("at").alias("runs")), "doc_id")
        .select("doc_id", "packed", "runs")
        .mapInArrow(_tag_windows, _WINDOWS)
    )
    windows = stored(spark, windows, "shared-windows").repartitionByRange("gram", "doc_id", "at")
    compared = stored(spark, windows.mapInArrow(_sort_windows, _SORTED), "compared-windows")
    earlier = Window.partitionBy("lead", "token").orderBy("doc_id", "at")
    across = compared.where("kind = 'open'").withColumn("nth", F.row_number().over(earlier)).where("nth > 1")
    found = [ordered.where("kind = 'repeat'"), heads.where("again"), compared.where("kind = 'repeat'"), across]
    return reduce(DataFrame.unionAll, [x.select("doc_id", "at") for x in found])


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int, np.ndarray, bytes]]:
    """Rows (doc_id, packed text, repeats) to id, size, removed spans and remaining bytes."""
    for batch in batches:
        for doc_id, packed, found in zip(*(batch.column(i) for i in range(3)), strict=True):
            data = zstandard.decompress(packed.as_py())
            spans = np.zeros((0, 2), np.int64)
            if found.is_valid:
                at = found.values.to_numpy()
                start, count = at >> _WIDTH, at & ((1 << _WIDTH) - 1)
                edge = np.zeros(len(data) + 2, np.int64)
                np.add.at(edge, start + 1, 1)
                np.add.at(edge, start + count + LENGTH, -1)
                change = np.flatnonzero(np.diff(np.cumsum(edge) > 0))
                spans = change.reshape(-1, 2)
            kept, last = [], 0
            for start, end in spans.tolist():
                kept.append(data[last:start])
                last = end
            kept.append(data[last:])
            yield doc_id.as_py(), len(data), spans, b"".join(kept)


def _kept_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for doc_id, size, spans, kept in _remove(batches):
        removed = int((spans[:, 1] - spans[:, 0]).sum())
        yield pa.RecordBatch.from_pylist(
            [{"doc_id": doc_id, "n_bytes": size, "n_removed": removed, "n_spans": len(spans), "kept": kept}], _KEPT
        )


_KEPT = pa.schema(
    [("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())]
)


def remove_repeats(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Every document without the bytes of passages that start earlier in the corpus.

    Returns doc_id, n_bytes, n_removed, n_spans (maximal removed runs) and kept (the remaining
    bytes, which may cut a multi-byte character). doc_id must be unique; null and empty texts
    keep nothing and remove nothing; other columns of `docs` are ignored.
    """
    found = repeated_passages(spark, docs).groupBy("doc_id").agg(F.collect_list("at").alias("found"))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    return (
        packed(texts)
        .join(found, "doc_id", "left")
        .select("doc_id", "packed", "found")
        .mapInArrow(_kept_texts, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
    )


def passage_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Repeated passages removed from all `documents`, with a digest of what remains."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return remove_repeats(spark, docs).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
