"""How far the sources of a language differ in their words.

Every source of a language has a price for each term that the language uses often: its smoothed share
of the source's words. Two sources are as far apart as the sum of the differences of their prices.
A source's prices are kept as sparse arrays, sorted by term id and cut into blocks, so no
task holds a whole vocabulary. For each unordered pair of sources and block, the shorter array is
searched in the longer one. Common terms, terms of one side only and terms that both lack are then priced
without visiting the latter, and the sum counts for both directions.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from costbook.llm.common import stored

#: Documents of a language that must hold a term.
LEAST_DOCS = 30
#: Share 1, and what is added to each count.
WHOLE, SMOOTHING = 1_000_000_000, 5
TOP_TERMS = 50
BLOCK_TERMS = 4096
#: Terms that a task counts before it passes them on.
COUNTED_TERMS = 300_000

#: A-Z to a-z, every other ASCII character but a-z to a space.
_LETTERS = bytes(i + 32 if 65 <= i <= 90 else i if 97 <= i <= 122 or i >= 128 else 32 for i in range(256))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (lang, source, text) to occurrences and documents of each term, added up as far as memory allows."""
    counts: dict[tuple, tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))

    def flush() -> Iterator[pa.RecordBatch]:
        for (lang, source), (words, docs) in counts.items():
            columns = [pa.array([x] * len(words), pa.string()) for x in (lang, source)]
            columns += [pa.array(list(words), pa.binary()).cast(pa.string()), pa.array(list(words.values()), pa.int64())]
            yield pa.RecordBatch.from_arrays([*columns, pa.array([docs[x] for x in words], pa.int64())], _COUNTS)
        counts.clear()

    for batch in batches:
        size = sum(len(words) for words, _ in counts.values())
        for lang, source, text in zip(*(batch.column(i) for i in range(3)), strict=True):
            words, docs = counts[lang.as_py(), source.as_py()]
            size -= len(words)
            found = text.as_buffer().to_pybytes().translate(_LETTERS).split()
            words.update(found)
            docs.update(set(found))
            size += len(words)
            if size > COUNTED_TERMS:
                yield from flush()
                size = 0
    yield from flush()


_COUNTS = ["lang", "source", "term", "n", "docs"]


def _price(count: Column, total: Column, terms: Column) -> Column:
    """1 + floor(WHOLE * (count + SMOOTHING) / (total + SMOOTHING * terms)), exactly."""
    share = F.lit(WHOLE).cast("decimal(10,0)") * (count + SMOOTHING).cast("decimal(19,0)")
    return 1 + F.call_function("div", share, (total + SMOOTHING * terms).cast("decimal(19,0)"))


def _merge_prices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum of price differences for each row: one pair of sources, one block of terms."""
    for batch in batches:
        terms, none, other_none = (batch.column(i).to_numpy() for i in (3, 4, 5))
        values = np.empty(len(terms), np.int64)
        for i in range(len(terms)):
            (ids, prices), (other_ids, other_prices) = (
                [x.to_numpy() for x in batch.column(c)[i].values.flatten()] for c in (6, 7)
            )
            value = np.abs(prices - other_none[i]).sum() + np.abs(other_prices - none[i]).sum()
            swap = len(ids) > len(other_ids)
            short, long = (other_ids, ids) if swap else (ids, other_ids)
            at = np.searchsorted(long, short)
            hit = np.flatnonzero(at < len(long))
            hit = hit[long[at[hit]] == short[hit]]
            one, two = (at[hit], hit) if swap else (hit, at[hit])
            a, b = prices[one], other_prices[two]
            value += (np.abs(a - b) - np.abs(a - other_none[i]) - np.abs(b - none[i])).sum()
            absent = terms[i] - len(ids) - len(other_ids) + len(hit)
            values[i] = value + absent * abs(none[i] - other_none[i])
        yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in range(3)), pa.array(values)], ["lang", "source", "item", "value"])


def _ranked(rows: DataFrame, part: str) -> DataFrame:
    """Rows (lang, source, item, value) with their rank in the source, from 1."""
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))


def source_divergence(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Distances between the sources of each language, and the terms that set each source apart.

    `docs` has lang, source and text; null counts as an empty string, also as the name of a language or
    source. Terms are runs of A-Z (as a-z), a-z and non-ASCII characters that at least LEAST_DOCS documents of the language
    hold. Returns lang, source, part, item, value and rank (by value, then item). Part `pair` has a row for
    every other source of the language: the sum of price differences over all its terms, 0 if it has none. Part
    `term` has the TOP_TERMS terms that the source uses more than its language does, by how much. Repeated rows count
    each time; an empty table gives no rows.
    """
    texts = docs.select(*(F.coalesce(F.col(x).cast("string"), F.lit("")).alias(x) for x in ("lang", "source", "text")))
    counts = texts.mapInArrow(_count_terms, "lang string, source string, term string, n long, docs long")
    counts = counts.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    counts = stored(spark, counts, "source-terms")
    terms = counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs"))
    terms = terms.where(F.col("docs") >= LEAST_DOCS).select("lang", "term", "lang_n", F.monotonically_increasing_id().alias("id"))
    terms = stored(spark, terms.withColumn("block", F.floor(F.col("id") / BLOCK_TERMS)), "terms")

    kept = counts.drop("docs").join(terms, ["lang", "term"])
    langs = terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = texts.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
    groups = stored(spark, groups.fillna(0, ["total", "terms", "lang_total"]), "sources")

    price = _price(F.col("n"), F.col("total"), F.col("terms"))
    priced = kept.join(groups, ["lang", "source"]).withColumn("price", price)
    more = F.col("price") - _price(F.col("lang_n"), F.col("lang_total"), F.col("terms"))
    apart = priced.select("lang", "source", F.col("term").alias("item"), more.alias("value")).where("value > 0")

    arrays = priced.groupBy("lang", "source", "block").agg(F.sort_array(F.collect_list(F.struct("id", "price"))).alias("prices"))
    sizes = terms.groupBy("lang", "block").agg(F.count("*").alias("size"))
    none = F.when(F.col("terms") > 0, _price(F.lit(0), F.col("total"), F.col("terms"))).otherwise(0)
    blocks = (
        groups.select("lang", "source", none.alias("none")).join(sizes, "lang", "left").fillna(0, ["block", "size"])
        .join(arrays, ["lang", "source", "block"], "left")
        .withColumn("prices", F.coalesce("prices", F.array().cast("array<struct<id:long,price:long>>")))
    )
    other = blocks.select("lang", "block", *(F.col(x).alias(f"other_{x}") for x in ("source", "none", "prices")))
    pairs = (
        blocks.join(other, ["lang", "block"]).where("source < other_source")
        .select("lang", "source", "other_source", "size", "none", "other_none", "prices", "other_prices")
        .mapInArrow(_merge_prices, "lang string, source string, item string, value long")
        .groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    )
    both = F.inline(F.array(F.struct("source", "item", "value"), F.struct(F.col("item").alias("source"), F.col("source").alias("item"), "value")))
    return _ranked(pairs.select("lang", both), "pair").unionAll(_ranked(apart, "term").where(F.col("rank") <= TOP_TERMS))


def audited_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The sources of `documents` compared within each language."""
    return source_divergence(spark, spark.read.parquet(f"{sf_dir}/documents.parquet"))


# The same audit with every source against every term of its language. Its sums hold 128 bits.
SOURCE_DIVERGENCE_SQL = r"""
WITH d AS (SELECT doc_id, coalesce(lang, '') AS lang, coalesce(source, '') AS source, coalesce(text, '') AS text FROM documents),
w AS (SELECT doc_id, lang, source,
             unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                       '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM d),
kept AS (SELECT lang, term, count(*) AS n FROM w GROUP BY ALL HAVING count(DISTINCT doc_id) >= 30),
grid AS (SELECT s.lang, s.source, kept.term, kept.n AS lang_n FROM (SELECT DISTINCT lang, source FROM d) s JOIN kept USING (lang)),
c AS (SELECT g.*, coalesce(x.n, 0) AS n FROM grid g
      LEFT JOIN (SELECT lang, source, term, count(*) AS n FROM w GROUP BY ALL) x USING (lang, source, term)),
t AS (SELECT *, sum(n) OVER s AS total, sum(lang_n) OVER s AS lang_total, count(*) OVER s AS v FROM c
      WINDOW s AS (PARTITION BY lang, source)),
p AS (SELECT lang, source, term, n, 1 + 1000000000::HUGEINT * (n + 5) // (total + 5 * v) AS p,
             1 + 1000000000::HUGEINT * (lang_n + 5) // (lang_total + 5 * v) AS q FROM t),
pairs AS (SELECT a.lang, a.source, b.source AS item, coalesce(sum(abs(x.p - y.p)), 0) AS value
          FROM (SELECT DISTINCT lang, source FROM d) a JOIN (SELECT DISTINCT lang, source FROM d) b ON a.lang = b.lang AND a.source <> b.source
          LEFT JOIN p x ON x.lang = a.lang AND x.source = a.source
          LEFT JOIN p y ON y.lang = b.lang AND y.source = b.source AND y.term = x.term
          GROUP BY ALL),
parts AS (SELECT lang, source, 'pair' AS part, item, value FROM pairs
          UNION ALL SELECT lang, source, 'term', term, p - q FROM p WHERE n > 0 AND p > q)
SELECT lang, source, part, item, value::BIGINT AS value,
       row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INTEGER AS rank
FROM parts QUALIFY part = 'pair' OR rank <= 50
"""
