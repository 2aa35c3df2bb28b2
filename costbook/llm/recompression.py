"""Removal of word passages that occur more than once, found by recompression.

Recompression renames a text round by round: a run of one repeated symbol becomes a new symbol,
then neighbours of which the first is of the left kind and the second of the right kind become
one. Names and kinds are hashes of what a symbol stands for, so all tasks give equal words equal names
without a shared dictionary. What happens inside a passage depends on its own words, except
at its edges. Equal windows therefore hold the same interior symbols wherever they stand:

1. Each window of WINDOW words picks JOINED interior symbols in a row, those with the smallest hash, from
   the highest round that leaves so many. Consecutive windows with the same pick are one stretch.
2. Spark counts the picks. Windows around one that occurs once occur once themselves. If all
   stretches around a pick are equal, all their windows repeat.
3. Only where different stretches share a pick, their windows are compared one by one.

Only windows that occur once travel back to their documents; every other window is a repeat. So a passage
that a third of all documents hold is counted, never gathered. Windows count as equal if their picks
and two 64-bit fingerprints agree.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costbook.llm.common import packed, row_blocks, stored, text_bytes

WINDOW = 35
ROUNDS = 2
#: Neighbouring symbols that are looked up together; single ones would often be common phrases.
JOINED = 4
BLOCK_BYTES = 2 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_LOW = np.uint64((1 << 32) - 1)
#: `at` holds the first word of a stretch and, in these low bits, its number of windows.
_WIDTH = 6


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xC2B2AE3D27D4EB4F)
    return x ^ (x >> np.uint64(32))


def _name_runs(names: np.ndarray, text: np.ndarray, low: np.ndarray, high: np.ndarray):
    """One symbol for every run of equal symbols of a text.

    `low` and `high` are the first interior symbol of a window that starts at each word, and
    the end of those of a window that ends there. Runs at a window's edges may go on outside.
    """
    starts = np.concatenate(([True], (names[1:] != names[:-1]) | (text[1:] != text[:-1])))
    first = np.flatnonzero(starts)
    length = np.diff(np.append(first, len(names))).astype(np.uint64)
    run = np.append(np.cumsum(starts) - 1, len(first))
    named = np.where(length > 1, _mix(names[first] * _BASE + length), names[first])
    return named, text[first], np.minimum(run[low] + 1, len(first)), run[np.maximum(high, 1) - 1]


def _name_pairs(names: np.ndarray, text: np.ndarray, low: np.ndarray, high: np.ndarray, number: int):
    """One symbol for every symbol of the left kind that one of the right kind follows."""
    left = _mix(names + np.uint64(number)) >> np.uint64(63) == 1
    joined = np.append(left[:-1] & ~left[1:] & (text[1:] == text[:-1]), False)
    starts = np.concatenate(([True], ~joined[:-1]))
    first = np.flatnonzero(starts)
    after = names[np.minimum(first + 1, len(names) - 1)]
    named = np.where(joined[first], _mix(_mix(names[first]) + after * _BASE), names[first])
    pair = np.append(np.cumsum(starts) - 1, len(first))
    # A right symbol at the start may belong to one outside, and so may a left one at the end.
    low = np.minimum(low + ~np.append(left, True)[low], len(names))
    high = np.maximum(high, 1)
    high = np.maximum(high - left[high - 1], 1)
    return named, text[first], pair[low], pair[high - 1] + 1


def _smallest(names: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Index of the leftmost symbol with the smallest hash in each range from `low` to `high`."""
    level = (_mix(names) & ~_LOW) | np.arange(len(names), dtype=np.uint64)
    size, span = high - low, 1
    found = np.empty(len(low), np.uint64)
    while True:
        fits = (size >= span) & (size < 2 * span)
        found[fits] = np.minimum(level[low[fits]], level[high[fits] - span])
        if not (size >= 2 * span).any():
            return (found & _LOW).astype(np.int64)
        level = np.minimum(level[:-span], level[span:])
        span *= 2


def _fingerprints(words: np.ndarray) -> np.ndarray:
    """Hash of the WINDOW words from each position."""
    size = len(words) - WINDOW + 1
    total = np.zeros(max(size, 0), np.uint64)
    for i in range(WINDOW if size > 0 else 0):
        total *= _BASE
        total += words[i : i + size]
    return _mix(total)


def _stretches(words: np.ndarray, text: np.ndarray):
    """Symbol, first window and number of windows of every stretch, and all windows' fingerprints.

    `words` are hashed words, `text` the ascending numbers of the texts that they belong to.
    """
    tags = _fingerprints(words)
    start = np.flatnonzero(text[: len(tags)] == text[WINDOW - 1 :])
    if not len(start):
        return np.empty(0, np.uint64), start, start, tags
    names, owner = words, text
    low, high = np.arange(len(words)), np.arange(1, len(words) + 1)
    symbol, place = np.empty(len(start), np.uint64), np.empty(len(start), np.int64)
    levels = [(names, low, high)]
    for number in range(ROUNDS):
        names, owner, low, high = _name_runs(names, owner, low, high)
        names, owner, low, high = _name_pairs(names, owner, low, high, number)
        levels.append((names, low, high))
    open_ = np.arange(len(start))
    for number, (names, low, high) in reversed(list(enumerate(levels))):
        for i in range(1, JOINED):
            names = _mix(names[:-1]) * _BASE + levels[number][0][i:]
        one, two = low[start[open_]], high[start[open_] + WINDOW - 1] - JOINED + 1
        inside = one < two
        chosen = _smallest(names, one[inside], two[inside])
        symbol[open_[inside]] = names[chosen]
        place[open_[inside]] = (number << 40) | chosen
        open_ = open_[~inside]
        if not len(open_):
            break
    new = np.concatenate(([True], (place[1:] != place[:-1]) | (start[1:] != start[:-1] + 1)))
    first = np.flatnonzero(new)
    return symbol[first], start[first], np.diff(np.append(first, len(start))), tags


def _hashed(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words, the number of the text of each, and each text's first word."""
    words = [x.split() for x in texts]
    sizes = np.array([len(x) for x in words], np.int64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, chain.from_iterable(words)), np.uint64, sizes.sum())
    return hashes, np.repeat(np.arange(len(texts)), sizes), np.cumsum(sizes) - sizes


def _find_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (doc_id, text) to one row for each stretch of windows."""
    for batch in batches:
        ids = batch.column(0).to_numpy()
        _, bounds = text_bytes(batch.column(1))
        for i, j in row_blocks(bounds, BLOCK_BYTES):
            words, text, begin = _hashed(batch.column(1).slice(i, j - i).to_pylist())
            symbol, first, count, tags = _stretches(words, text)
            stretch = _mix(tags[first] * _BASE + tags[first + count - 1]) + count.astype(np.uint64)
            row = text[first]
            columns = (symbol.view(np.int64), stretch.view(np.int64), ids[i + row], ((first - begin[row]) << _WIDTH) | count)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["symbol", "stretch", "doc_id", "at"])


def _tag_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (doc_id, packed text, stretches) to one row for each window of the stretches."""
    for batch in batches:
        for doc_id, data, found in zip(*(batch.column(i) for i in range(3)), strict=True):
            tags = _fingerprints(_hashed([zstandard.decompress(data.as_py())])[0])
            symbol, at, n = (x.to_numpy() for x in found.values.flatten())
            count = at & ((1 << _WIDTH) - 1)
            row = np.repeat(np.arange(len(at)), count)
            place = (at >> _WIDTH)[row] + np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
            columns = (symbol[row], tags[place].view(np.int64), np.full(len(row), doc_id.as_py()), (place << _WIDTH) | 1, n[row])
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["symbol", "tag", "doc_id", "at", "n"])


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))


def _packed(docs: DataFrame) -> DataFrame:
    """Compressed texts by document; two joins of one job share this shuffle."""
    return packed(_texts(docs)).where("doc_id is not null")


def single_windows(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Rows (doc_id, at) for all windows of WINDOW words that occur once among all texts.

    `docs` has doc_id and text. `at` is the first word of the first window times 64, plus a
    number of consecutive windows. Null and short texts have no windows.
    """
    found = _texts(docs).mapInArrow(_find_stretches, "symbol long, stretch long, doc_id long, at long")
    kinds = found.groupBy("symbol", "stretch").agg(
        F.count("*").alias("n"), F.min("doc_id").alias("doc_id"), F.min_by("at", "doc_id").alias("at")
    )
    kinds = stored(spark, kinds.drop("stretch"), "window-stretches")
    several = kinds.groupBy("symbol").agg(F.count("*").alias("kinds")).where("kinds > 1")
    kinds = kinds.join(several, "symbol", "left")
    mixed = kinds.where("kinds is not null").groupBy("doc_id")
    wanted = mixed.agg(F.collect_list(F.struct("symbol", "at", "n")).alias("stretches"))
    windows = (
        _packed(docs)
        .join(wanted, "doc_id")
        .select("doc_id", "packed", "stretches")
        .mapInArrow(_tag_windows, "symbol long, tag long, doc_id long, at long, n long")
        .groupBy("symbol", "tag")
        .agg(F.sum("n").alias("n"), F.min("doc_id").alias("doc_id"), F.min("at").alias("at"))
    )
    alone = kinds.where("n = 1 and kinds is null")
    return alone.select("doc_id", "at").unionAll(windows.where("n = 1").select("doc_id", "at"))


def _drop_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (doc_id, packed text, windows that occur once) to the words outside all other windows."""
    for batch in batches:
        for doc_id, data, single in zip(*(batch.column(i) for i in range(3)), strict=True):
            words = zstandard.decompress(data.as_py()).split()
            windows = max(len(words) - WINDOW + 1, 0)
            edge = np.zeros(windows + 1, np.int64)
            if single.is_valid:
                at = single.values.to_numpy()
                np.add.at(edge, at >> _WIDTH, 1)
                np.add.at(edge, (at >> _WIDTH) + (at & ((1 << _WIDTH) - 1)), -1)
            repeats = np.flatnonzero(np.cumsum(edge)[:windows] == 0)
            cover = np.zeros(len(words) + 1, np.int64)
            np.add.at(cover, repeats, 1)
            np.add.at(cover, repeats + WINDOW, -1)
            kept = np.flatnonzero(np.cumsum(cover)[:-1] == 0).tolist()
            text = b" ".join([words[i] for i in kept])
            yield pa.RecordBatch.from_pylist(
                [{"doc_id": doc_id.as_py(), "n_words": len(words), "n_removed": len(words) - len(kept), "kept": text}], _KEPT
            )


_KEPT = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.string())])


def remove_shared_passages(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Every document without the passages of WINDOW or more words that occur anywhere else too.

    All copies go, the first one and those in the same document included. Returns doc_id, n_words, n_removed and
    kept (the remaining words, joined by one space). Words are separated by ASCII white space. Null
    and empty texts have no words; texts of fewer than WINDOW words stay whole. doc_id must be unique; other
    columns of `docs` are ignored.
    """
    single = single_windows(spark, docs).groupBy("doc_id").agg(F.collect_list("at").alias("single"))
    return (
        _packed(docs)
        .join(single, "doc_id", "left")
        .select("doc_id", "packed", "single")
        .mapInArrow(_drop_repeats, "doc_id long, n_words long, n_removed long, kept string")
    )


def unshared_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Passages that recur removed from all `documents`, with a digest of what remains."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return remove_shared_passages(spark, docs).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
