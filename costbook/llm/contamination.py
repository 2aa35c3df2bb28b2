"""Benchmark passages in training documents, found through a positional inverted index.

The index holds postings (term, document, position) of training tokens. A test phrase is
looked up by its two rarest terms: their position lists, each shifted by the term's place in
the phrase, are intersected, so only places where both terms stand in the right distance are
left. Postings of the rarest terms also carry their neighbouring words, which then decide
whether the whole phrase is there or merely most of its words are near. Terms that no phrase looks up are not
stored, and phrases of whose words the corpus lacks too many for a near match are dropped at once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from costbook.llm.common import stored

PHRASE = 10
#: Share of a phrase's words that stand together in a near match.
NEAR = 0.8
#: Terms that are broadcast at once; a larger set takes several passes over the corpus.
BROADCAST_TERMS = 200_000
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """Words of a text: runs of ASCII letters and digits and all other characters from U+0080 on.

    Only A-Z change case. Null gives null.
    """
    return F.array_remove(F.split(F.translate(text, UPPER, UPPER.lower()), BETWEEN_WORDS), "")


def phrases(items: DataFrame) -> DataFrame:
    """Every PHRASE consecutive words of each item (item_id, terms); all words of a shorter one."""
    last = F.greatest(F.size("words") - PHRASE + 1, F.lit(1))
    starts = items.select("item_id", words(F.col("text")).alias("words")).where(F.size("words") > 0)
    return starts.select("item_id", "words", F.explode(F.sequence(F.lit(1), last)).alias("start")).select(
        "item_id", F.slice("words", F.col("start"), PHRASE).alias("terms")
    )


def _in_parts(terms: DataFrame, look_up) -> DataFrame:
    """`look_up(part)` over parts of `terms` small enough to broadcast, all results together."""
    parts = -(-terms.count() // BROADCAST_TERMS) or 1
    chosen = F.pmod(F.xxhash64("term"), F.lit(parts))
    return reduce(DataFrame.unionAll, [look_up(F.broadcast(terms.where(chosen == i))) for i in range(parts)])


def find_phrases(spark: SparkSession, docs: DataFrame, items: DataFrame) -> DataFrame:
    """Places of test phrases in the training documents.

    `docs` has doc_id and text, `items` item_id and text. Returns doc_id, start (position of
    the first word, from 0), n_words, terms (the phrase), exact (whether it stands there word
    for word) and n_near (how many of its distinct words stand among the neighbours). Inexact
    rows are proximity matches: the two rarest terms that the corpus has are in place, and NEAR of the distinct words
    are among the neighbours. Null and empty texts match nothing.
    """
    tokens = docs.select("doc_id", words(F.col("text")).alias("words"))
    distinct = phrases(items).select("terms").distinct().withColumn("phrase", F.monotonically_increasing_id())
    distinct = stored(spark, distinct, "phrases")
    placed = distinct.select("phrase", F.size("terms").alias("n_words"), F.posexplode("terms").alias("place", "term"))
    vocabulary = placed.select("term").distinct()
    counts = _in_parts(
        vocabulary, lambda part: tokens.select(F.explode("words").alias("term")).join(part, "term").groupBy("term").count()
    )
    rarest = F.slice(F.sort_array(F.collect_list(F.when(F.col("count") > 0, F.struct("count", "place", "term")))), 1, 2)
    lookups = (
        placed.join(stored(spark, counts, "term-counts"), "term", "left")
        .groupBy("phrase").agg(rarest.alias("rarest"), (F.count("count") >= NEAR * F.first("n_words")).alias("found")).where("found")
        .select("phrase", F.size("rarest").alias("needed"), F.posexplode("rarest").alias("nth", "rare"))
        .select("phrase", "needed", "nth", "rare.place", "rare.term")
    )
    lookups = stored(spark, lookups, "lookups")
    first = F.greatest(F.col("position") - PHRASE + 1, F.lit(0))

    def postings(part: DataFrame) -> DataFrame:
        rows = tokens.select("doc_id", "words", F.posexplode("words").alias("position", "term")).join(part, "term")
        around = F.when(F.col("nth") == 0, F.slice("words", first + 1, 2 * PHRASE - 1))
        return rows.select("term", "doc_id", "position", first.alias("from"), around.alias("around"))

    index = stored(spark, _in_parts(lookups.groupBy("term").agg(F.min("nth").alias("nth")), postings), "postings")
    start = F.col("position") - F.col("place")
    aligned = (
        index.select("term", "doc_id", "position").join(lookups, "term").withColumn("start", start).where("start >= 0")
        .groupBy("doc_id", "start", "phrase").agg(F.count("*").alias("n"), F.first("needed").alias("needed"))
        .where("n = needed").drop("n", "needed")
    )
    leads = lookups.where("nth = 0").select("phrase", "place", "term").join(distinct, "phrase")
    near = (
        aligned.join(leads, "phrase").withColumn("position", F.col("start") + F.col("place"))
        .join(index.where("around is not null"), ["doc_id", "term", "position"])
    )
    there = F.slice("around", F.col("start") - F.col("from") + 1, F.size("terms"))
    places = near.select(
        "doc_id", "start", F.size("terms").alias("n_words"), "terms", (there == F.col("terms")).alias("exact"),
        F.size(F.array_intersect("terms", "around")).alias("n_near"),
    )
    return places.where(F.col("exact") | (F.col("n_near") >= NEAR * F.size(F.array_distinct("terms"))))


def contamination(spark: SparkSession, docs: DataFrame, items: DataFrame) -> DataFrame:
    """For every document, its words that belong to exact test phrases and the items they come from.

    Returns doc_id, n_words, n_hit (words inside any phrase), item_ids (distinct, sorted as
    strings; empty if none) and near_item_ids, the items of which only near matches were found. Null and empty texts
    have no words. doc_id must be unique.
    """
    hits = stored(spark, find_phrases(spark, docs, items).select("doc_id", "start", "n_words", "terms", "exact"), "hits")
    covered = (
        hits.where("exact").select("doc_id", F.explode(F.sequence("start", F.col("start") + F.col("n_words") - 1)).alias("place"))
        .distinct().groupBy("doc_id").agg(F.count("*").alias("n_hit"))
    )
    named = (
        hits.groupBy("doc_id", "terms").agg(F.max("exact").alias("exact")).join(phrases(items).distinct(), "terms")
        .groupBy("doc_id", F.col("item_id").cast("string").alias("item")).agg(F.max("exact").alias("exact"))
        .groupBy("doc_id").agg(*[F.array_sort(F.collect_list(F.when(kind, F.col("item")))).alias(name)
                                 for name, kind in (("item_ids", F.col("exact")), ("near_item_ids", ~F.col("exact")))])
    )
    sizes = docs.select("doc_id", F.coalesce(F.size(words(F.col("text"))), F.lit(0)).cast("long").alias("n_words"))
    return (
        sizes.join(named.join(covered, "doc_id", "left"), "doc_id", "left")
        .select("doc_id", F.greatest("n_words", F.lit(0)).alias("n_words"), F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                *[F.coalesce(c, F.array().cast("array<string>")).alias(c) for c in ("item_ids", "near_item_ids")])
    )


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each of the `documents` stands in `benchmark`, with a digest of the items."""
    found = contamination(
        spark, spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    )
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
        "near_item_ids",
    )
