"""Similarity join of texts by the Jaccard index of their word n-grams.

1. Texts with the same set of n-grams form a class; only one text of each class goes on.
2. MinHash signatures are cut into bands. Texts that agree on a whole band meet in a bucket;
   buckets with the same members as an earlier one are dropped.
3. Within a bucket, MinHash values are compared a few at a time. A pair is dropped as soon as
   the posterior probability that it reaches the threshold falls below a tolerance.
4. What is left is verified exactly on the n-grams, and each link is counted in the first band
   that its texts share. Large buckets are split into blocks, and pairs of blocks are compared
   in tasks of their own. A task returns counts and a spanning forest, never its pairs.

With 32 bands of 5 values, a pair at the threshold of 0.8 shares no band with a probability of
3 in a million; for more similar pairs it is smaller still.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costbook.llm.common import packed, row_blocks, stored, text_bytes

WORDS = 5
THRESHOLD = 0.8
BANDS, ROWS = 32, 5
#: Posterior probability of reaching the threshold below which a pair is dropped.
TOLERANCE = 1e-6
COMPARED_AT_ONCE = 16
#: N-grams that a block of a large bucket may hold.
BLOCK_NGRAMS = 400_000
BLOCK_BYTES = 1 << 20

_RNG = np.random.default_rng(11)
_FACTORS = _RNG.integers(0, 2**63, BANDS * ROWS, np.uint64) * np.uint64(2) + np.uint64(1)
_OFFSETS = _RNG.integers(0, 2**63, BANDS * ROWS, np.uint64)
_BYTES = _RNG.integers(0, 2**63, 256, np.uint64)
_BASE = np.uint64(0xC2B2AE3D27D4EB4F)
_IN_WORD = np.array([i >= 128 or chr(i).isalnum() for i in range(256)])


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def ngrams(raw: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
    """The distinct hashed n-grams of each text, ascending.

    Words are runs of letters, digits and non-ASCII characters. A text of fewer than WORDS
    words has one n-gram of them all; a text without words has none.
    """
    inside = _IN_WORD[raw]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    begins = bounds[:-1][bounds[:-1] < len(raw)]
    first[begins] = inside[begins]
    starts = np.flatnonzero(first)
    of_text = np.searchsorted(starts, bounds)
    if not len(starts):
        return [np.empty(0, np.uint64)] * (len(bounds) - 1)
    letters = np.flatnonzero(inside)
    segment = np.searchsorted(letters, starts)
    place = np.arange(len(letters)) - np.repeat(segment, np.diff(np.append(segment, len(letters))))
    powers = np.multiply.accumulate(np.full(place.max() + 1, _BASE))
    words = _mix(np.add.reduceat(_BYTES[raw[letters]] * powers[place], segment))
    joined = words.copy()
    for step in range(1, WORDS):
        joined = joined[: len(words) - step] * _BASE + words[step:] if len(words) > step else joined[:0]
    joined = _mix(joined)
    out = []
    for start, end in zip(of_text[:-1].tolist(), of_text[1:].tolist(), strict=True):
        if end - start >= WORDS:
            out.append(np.unique(joined[start : end - WORDS + 1]))
        else:
            short = np.full(min(1, end - start), end - start, np.uint64)
            for i in range(start, end):
                short = short * _BASE + words[i : i + 1]
            out.append(_mix(short))
    return out


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """MinHash values (texts, BANDS * ROWS) of sets that aren't empty."""
    flat, starts = np.concatenate(sets), np.cumsum([0, *map(len, sets[:-1])])
    out = np.empty((len(sets), len(_FACTORS)), np.uint32)
    for i, (factor, offset) in enumerate(zip(_FACTORS, _OFFSETS, strict=True)):
        out[:, i] = np.minimum.reduceat(flat * factor + offset, starts) >> np.uint64(32)
    return out


def _sets_of(column: pa.Array) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    """Rows with words and their n-grams, block by block."""
    raw, bounds = text_bytes(column)
    for i, j in row_blocks(bounds, BLOCK_BYTES):
        sets = ngrams(raw[bounds[i] : bounds[j]], bounds[i : j + 1] - bounds[i])
        rows = [k for k, x in enumerate(sets) if len(x)]
        if rows:
            yield np.array(rows) + i, [sets[k] for k in rows]


def _profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (doc_id, text) to a 128-bit key of the set of n-grams, its size and its band keys."""
    for batch in batches:
        ids = batch.column(0).to_numpy()
        for rows, sets in _sets_of(batch.column(1)):
            starts = np.cumsum([0, *map(len, sets[:-1])])
            flat = np.concatenate(sets)
            high, low = np.add.reduceat(flat * _BASE, starts), np.add.reduceat(_mix(flat + _BASE), starts)
            values = signatures(sets).astype(np.uint64).reshape(len(sets), BANDS, ROWS)
            keys = np.tile(np.arange(BANDS, dtype=np.uint64), (len(sets), 1))
            for i in range(ROWS):
                keys = _mix(keys * _BASE + values[:, :, i])
            columns = (ids[rows], high.view(np.int64), low.view(np.int64), np.array([*map(len, sets)]))
            bands = pa.FixedSizeListArray.from_arrays(pa.array(keys.ravel().view(np.int64)), BANDS).cast(pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns), bands], ["doc_id", "high", "low", "size", "bands"])


def least_matches(threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> dict[int, int]:
    """For each number of compared MinHash values, the fewest matches that keep a pair.

    With a uniform prior, the posterior probability that the similarity reaches the threshold
    after m matches in n comparisons is that of at most m successes in n + 1 trials.
    """
    out = {}
    for n in range(COMPARED_AT_ONCE, BANDS * ROWS + 1, COMPARED_AT_ONCE):
        chance, m = 0.0, -1
        while chance < tolerance:
            m += 1
            chance += comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        out[n] = m
    return out


def _bucket_links(table: pa.Table) -> pa.Table:
    """Links within one bucket or pair of blocks: for each text its number and a root text."""
    ids = table["class_id"].to_numpy()
    order = np.argsort(ids)
    ids, block = ids[order], table["block"].to_numpy()[order]
    band, across = table["band"][0].as_py(), table["one"][0].as_py() != table["two"][0].as_py()
    sets = [np.frombuffer(x, np.uint64) for x in table["ngrams"].take(pa.array(order)).to_pylist()]
    sizes, values = np.array([*map(len, sets)]), signatures(sets)
    starts = np.cumsum(sizes) - sizes
    distinct, flat = np.unique(np.concatenate(sets), return_inverse=True)
    least = least_matches()
    links, root, marked = np.zeros(len(ids), np.int64), np.arange(len(ids)), np.zeros(len(distinct), bool)
    for i in range(len(ids) - 1):
        others = np.arange(i + 1, len(ids))
        if across:
            others = others[block[i + 1 :] != block[i]]
        others = others[np.minimum(sizes[others], sizes[i]) >= THRESHOLD * np.maximum(sizes[others], sizes[i])]
        same = np.zeros(len(others), np.int64)
        for n, fewest in least.items():
            part = slice(n - COMPARED_AT_ONCE, n)
            same += (values[others, part] == values[i, part]).sum(1)
            others, same = others[same >= fewest], same[same >= fewest]
        shared = (values[others] == values[i]).reshape(-1, BANDS, ROWS).all(2)
        others = others[shared.any(1) & (shared.argmax(1) == band)]
        if not len(others):
            continue
        own = flat[starts[i] : starts[i] + sizes[i]]
        marked[own] = True
        common = np.add.reduceat(marked[flat].astype(np.int64), starts)[others]
        marked[own] = False
        others = others[common >= THRESHOLD * (sizes[i] + sizes[others] - common)]
        links[i] += len(others)
        links[others] += 1
        joined = np.unique(root[np.append(others, i)])
        if len(joined) > 1:
            root[np.isin(root, joined)] = joined[0]
    linked = np.flatnonzero(links)
    columns = [pa.array(x) for x in (ids[linked], links[linked], ids[root[linked]])]
    return pa.Table.from_arrays(columns, ["class_id", "n_links", "root"])


def _emit_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (doc_id, packed text, buckets) to one row for each bucket, with the n-grams."""
    for batch in batches:
        for doc_id, data, buckets in zip(*batch.columns[:3], strict=True):
            text = np.frombuffer(zstandard.decompress(data.as_py()), np.uint8)
            own = ngrams(text, np.array([0, len(text)]))[0].tobytes()
            rows = [x | {"class_id": doc_id.as_py(), "ngrams": own} for x in buckets.as_py()]
            yield pa.RecordBatch.from_pylist(rows, _MEMBERS)


_MEMBERS = pa.schema(
    [(x, pa.int64()) for x in ("class_id", "key")]
    + [(x, pa.int32()) for x in ("band", "block", "one", "two")]
    + [("ngrams", pa.binary())]
)


def components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """Connected components of `edges` (a, b): every node that isn't the smallest of its
    component, as `a`, with the smallest as `b`.

    Each round ties all neighbours of a node to the smallest of them, until only stars are left.
    """
    edges = stored(spark, edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    while True:
        parents = edges.groupBy("a").agg(F.count("*").alias("n")).where("n > 1").select("a")
        inner = edges.join(edges.select(F.col("a").alias("b")), "b", "left_semi").select("a")
        if parents.unionAll(inner).isEmpty():
            return edges
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = stored(spark, both.groupBy("a").agg(F.least("a", F.min("b")).alias("least")), "smallest")
        tied = both.join(smallest, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = tied.unionAll(smallest.toDF("a", "b")).where("a > b").distinct()
        edges = stored(spark, edges, "edges")


def similar_texts(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """For every document: class_id, n_links and group_id.

    class_id is the smallest doc_id with the same set of n-grams, n_links the number of other
    classes at a similarity of THRESHOLD or more, and group_id the smallest doc_id of all that
    such links connect. Texts are compared in lower case. Null texts and texts without words
    are alone in their class and group. doc_id must be unique.
    """
    texts = docs.select("doc_id", F.lower(F.coalesce("text", F.lit(""))).cast("binary").alias("text"))
    profiles = stored(
        spark, texts.mapInArrow(_profile, "doc_id long, high long, low long, size long, bands array<long>"), "profiles"
    )
    classes = stored(spark, profiles.groupBy("high", "low").agg(F.min("doc_id").alias("class_id")), "classes")
    banded = stored(
        spark,
        profiles.join(classes.select(F.col("class_id").alias("doc_id")), "doc_id")
        .select(F.col("doc_id").alias("class_id"), "size", F.posexplode("bands").alias("band", "key")),
        "bands",
    )
    buckets = (
        banded.groupBy("band", "key")
        .agg(F.count("*").alias("n"), F.sum("size").alias("size"), F.bit_xor(F.xxhash64("class_id")).alias("members"))
        .where("n > 1")
        .groupBy("n", "members", "size").agg(F.min(F.struct("band", "key")).alias("first"))
        .select("first.band", "first.key", F.ceil(F.col("size") / BLOCK_NGRAMS).cast("int").alias("blocks"))
    )
    buckets = stored(spark, buckets, "buckets")
    block = F.pmod(F.hash("class_id"), F.col("blocks"))
    placed = (
        banded.join(buckets, ["band", "key"])
        .select("class_id", "band", "key", block.alias("block"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
        .select("class_id", F.struct(
            "key", "band", "block", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two")
        ).alias("bucket"))
        .groupBy(F.col("class_id").alias("doc_id")).agg(F.collect_list("bucket").alias("buckets"))
    )
    members = packed(texts).join(placed, "doc_id").select("doc_id", "packed", "buckets").mapInArrow(
        _emit_members, "class_id long, key long, band int, block int, one int, two int, ngrams binary"
    )
    found = stored(
        spark,
        members.groupBy("band", "key", "one", "two").applyInArrow(_bucket_links, "class_id long, n_links long, root long"),
        "links",
    )
    links = found.groupBy("class_id").agg(F.sum("n_links").alias("n_links"))
    groups = components(spark, found.select(F.col("class_id").alias("a"), F.col("root").alias("b"))).toDF("class_id", "group_id")
    known = stored(spark, classes.join(links, "class_id", "left").join(groups, "class_id", "left"), "linked-classes")
    of_doc = profiles.select("doc_id", "high", "low").join(known, ["high", "low"]).drop("high", "low")
    return docs.select("doc_id").join(of_doc, "doc_id", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("group_id", "class_id", "doc_id").alias("group_id"),
    )


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classes, links and groups of all `documents` by five-word n-grams."""
    return similar_texts(spark, spark.read.parquet(f"{sf_dir}/documents.parquet"))
