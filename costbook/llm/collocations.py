"""Phrases of two to four words that belong together, from a weighted de Bruijn graph.

Nodes are phrases, edges are phrases of one more word that join two overlapping nodes, and an edge's weight is how
often it occurs. Only the longest phrase that starts at each word is counted, so every word adds one:

1. Spark counts pairs of neighbouring words by hash, then triples of frequent pairs. What is rarer than LEAST cannot
   be part of a result, so the text is cut there into paths. Frequent ones are kept as bitmaps of fixed size; what
   these let through by mistake costs time only.
2. Each word of a path adds one to the edge of LONGEST words that starts there, or near the path's end to the
   shorter phrase that is left.
3. The count of a shorter phrase is the flow through its node: the weights of all edges that leave it,
   plus the path ends that stop there.
4. A node whose flow goes almost wholly through one edge is folded into it: the longer phrase stands for both.

Phrases are then scored by the share of their weakest cut.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from costbook.llm.common import row_blocks, stored, text_bytes

LONGEST = 4
#: Occurrences that a phrase needs.
LEAST = 30
#: A phrase is dropped if a longer one holds this share (in percent) of its occurrences.
COVERED = 80
TOP_PHRASES = 2000
#: Bits of each map of frequent neighbours (16 MB).
MAP_BITS = 1 << 27
BLOCK_BYTES = 1 << 20
#: Phrases that a task counts before it passes them on.
COUNTED_PHRASES = 200_000

#: A-Z to a-z, a tab to a space, and everything that ends a piece to a full stop.
_PIECES = bytes(i + 32 if 65 <= i <= 90 else 32 if i == 9 else 46 if i in b".,;:!?\n\x0b\x0c\r" else i for i in range(256))
_END = b"."


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes], np.ndarray]]:
    """Rows (lang, text) to blocks of one language: its name, words with piece ends between them, and the words' hashes
    (0 where a piece ends)."""
    for batch in batches:
        langs = batch.column(0).to_pylist()
        _, bounds = text_bytes(batch.column(1))
        for i, j in row_blocks(bounds, BLOCK_BYTES):
            texts = defaultdict(list)
            for lang, text in zip(langs[i:j], batch.column(1).slice(i, j - i), strict=True):
                texts[lang].append(text.as_buffer().to_pybytes())
            for lang, own in texts.items():
                words = _END.join(own).translate(_PIECES).replace(_END, b" . ").split()
                names = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
                ends = names == np.uint64(xxhash.xxh64_intdigest(_END))
                names = _mix(names + np.uint64(xxhash.xxh64_intdigest(lang))) | np.uint64(1)
                names[ends] = 0
                yield lang, words, names


def _hashed(names: np.ndarray, size: int) -> np.ndarray:
    """Hashes of `size` neighbouring words from each word; 0 where a piece ends before."""
    total, inside = names, names != 0
    for i in range(1, size):
        total = _mix(total[:-1]) + names[i:]
        inside = inside[:-1] & (names[i:] != 0)
    return np.where(inside, _mix(total) | np.uint64(1), np.uint64(0))


def _known(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether the bitmap has each hash."""
    bit = (hashes >> np.uint64(1)) & np.uint64(64 * len(bitmap) - 1)
    return ((bitmap[bit >> np.uint64(6)] >> (bit & np.uint64(63))) & np.uint64(1) == 1) & (hashes != 0)


def _count(size: int, shorter):
    """Count `size` neighbouring words by hash, where those without the first or the last one are frequent."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, names in _blocks(batches):
            hashes = _hashed(names, size)
            wanted = hashes != 0
            if shorter is not None:
                inner = _known(shorter.value, _hashed(names, size - 1))
                wanted &= inner[:-1] & inner[1:]
            found, n = np.unique(hashes[wanted], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], ["hash", "n"])

    return run


def frequent_neighbours(texts: DataFrame, size: int, shorter=None) -> np.ndarray:
    """A bitmap of MAP_BITS bits with all `size` neighbouring words that occur LEAST times in their language.

    `shorter` is the broadcast bitmap of one word less, if there is one.
    """
    counted = texts.mapInArrow(_count(size, shorter), "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n"))
    bit = F.shiftrightunsigned("hash", 1).bitwiseAND(F.lit(MAP_BITS - 1))
    value = F.call_function("shiftleft", F.lit(1).cast("long"), bit.bitwiseAND(F.lit(63)).cast("int"))
    cells = counted.where(F.col("n") >= LEAST).groupBy(F.shiftright(bit, 6).alias("cell"))
    table = cells.agg(F.bit_or(value).alias("bits")).toArrow()
    bitmap = np.zeros(MAP_BITS // 64, np.uint64)
    bitmap[table["cell"].to_numpy()] = table["bits"].to_numpy().view(np.uint64)
    return bitmap


def _edges(texts: DataFrame, pairs, triples) -> DataFrame:
    """Occurrences of the longest phrase that starts at each word: lang, phrase, size and n.

    The empty phrase of size 0 stands for all words. A phrase may have several rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[tuple[str, int], Counter] = defaultdict(Counter)

        def flush() -> Iterator[pa.RecordBatch]:
            for (lang, size), phrases in counts.items():
                columns = [pa.array([lang] * len(phrases), pa.string()), pa.array(list(phrases), pa.binary()).cast(pa.string())]
                columns += [pa.array([size] * len(phrases), pa.int32()), pa.array(list(phrases.values()), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "size", "n"])
            counts.clear()

        for lang, words, names in _blocks(batches):
            pair, triple = (
                np.append(_known(x.value, _hashed(names, n)), [False] * LONGEST) for n, x in ((2, pairs), (3, triples))
            )
            size = (names != 0).astype(np.int64)
            on = pair[: len(words)]
            size += on
            for i in range(LONGEST - 2):
                on = on & triple[i : i + len(words)]
                size += on
            counts[lang, 0][b""] += int((size > 0).sum())
            for n in range(1, LONGEST + 1):
                at = np.flatnonzero(size == n).tolist()
                counts[lang, n].update([words[i] for i in at] if n == 1 else [b" ".join(words[i : i + n]) for i in at])
            if sum(map(len, counts.values())) > COUNTED_PHRASES:
                yield from flush()
        yield from flush()

    return texts.mapInArrow(run, "lang string, phrase string, size int, n long")


def collocations(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The TOP_PHRASES phrases of each language that are most tightly bound.

    `docs` has lang and text. Pieces end at `.,;:!?` and line ends; words are what spaces and tabs leave of them,
    with A-Z as a-z. Returns lang (`und` for null), rank, phrase, a (its occurrences), l and r (those of its two parts at
    the weakest cut), n (all words of the language) and score, floor(2000000 a / (l + r)). Null and empty
    texts have no words. Repeated rows count each time; an empty table gives no rows.
    """
    texts = docs.select(F.coalesce(F.col("lang"), F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    pairs = spark.sparkContext.broadcast(frequent_neighbours(texts, 2))
    triples = spark.sparkContext.broadcast(frequent_neighbours(texts, 3, pairs))
    edges = _edges(texts, pairs, triples)
    flow = edges.select("lang", F.explode(F.sequence(F.least(F.lit(1), "size"), "size")).alias("size"), "phrase", "n")
    flow = flow.withColumn("phrase", F.expr("substring_index(phrase, ' ', size)"))
    nodes = flow.groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST)
    nodes = stored(spark, nodes, "phrase-nodes")
    words = nodes.where("size = 0").select("lang", F.col("n").alias("words"))

    longer = nodes.where("size > 2")
    ends = F.explode(F.array(F.expr("substring_index(phrase, ' ', size - 1)"), F.expr("substring_index(phrase, ' ', 1 - size)")))
    heaviest = longer.select("lang", ends.alias("phrase"), "n").groupBy("lang", "phrase").agg(F.max("n").alias("heaviest"))
    share = lambda x: x.cast("decimal(20,0)")
    folded = 100 * share(F.col("heaviest")) >= COVERED * share(F.col("a"))
    phrases = nodes.where("size > 1").select("lang", "phrase", "size", F.col("n").alias("a")).join(heaviest, ["lang", "phrase"], "left")
    phrases = phrases.where(~F.coalesce(folded, F.lit(False))).drop("heaviest")

    part = lambda name, count: nodes.select("lang", F.col("phrase").alias(name), F.col("n").alias(count))
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.withColumns({"first": F.expr("substring_index(phrase, ' ', k)"), "rest": F.expr("substring_index(phrase, ' ', k - size)")})
    cuts = cuts.join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"])
    score = F.call_function("div", F.lit(2_000_000).cast("decimal(7,0)") * share(F.col("a")), share(F.col("l") + F.col("r")))
    weakest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    best = weakest.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= TOP_PHRASES)
    return best.join(words, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", F.col("words").alias("n"), "cut.score"
    )


def document_phrases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The phrases of all `documents`."""
    return collocations(spark, spark.read.parquet(f"{sf_dir}/documents.parquet"))


# The same phrases with a row for every phrase at every word.
COLLOCATIONS_SQL = r"""
WITH pieces AS (
  SELECT coalesce(lang, 'und') AS lang,
         unnest(regexp_split_to_array(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]')) AS piece
  FROM documents),
w AS (SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS w FROM pieces),
starts AS (SELECT lang, w, unnest(range(1, len(w) + 1)) AS i FROM w),
grams AS (SELECT lang, w[i:i + m - 1] AS p, m FROM starts, range(1, 5) s(m) WHERE i + m - 1 <= len(w)),
f AS (SELECT lang, p, m, count(*) AS n FROM grams GROUP BY ALL),
total AS (SELECT lang, sum(n) AS n FROM f WHERE m = 1 GROUP BY 1),
c AS (SELECT * FROM f WHERE m > 1 AND n >= 30),
inner_ AS (SELECT c.lang, c.p[i:i + k - 1] AS p, max(c.n) AS n FROM c, range(1, 4) a(i), range(2, 4) b(k)
           WHERE k < m AND i + k - 1 <= m GROUP BY ALL),
open_ AS (SELECT c.* FROM c LEFT JOIN inner_ USING (lang, p) WHERE inner_.n IS NULL OR 100 * inner_.n < 80 * c.n),
cuts AS (SELECT o.lang, o.p, o.n AS a, k, x.n AS l, y.n AS r, 2000000::HUGEINT * o.n // (x.n + y.n) AS score
         FROM open_ o, range(1, 4) b(k), f x, f y
         WHERE k < o.m AND x.lang = o.lang AND x.p = o.p[1:k] AND y.lang = o.lang AND y.p = o.p[k + 1:]),
best AS (SELECT * FROM cuts QUALIFY row_number() OVER (PARTITION BY lang, p ORDER BY score, k) = 1),
ranked AS (SELECT *, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, array_to_string(p, ' ')) AS rank FROM best)
SELECT lang, rank, array_to_string(p, ' ') AS phrase, a, l, r, total.n::BIGINT AS n, score::BIGINT AS score
FROM ranked JOIN total USING (lang) WHERE rank <= 2000
"""
