"""Turns raw documents into token ids for training, in five stages.

Each stage works on what the stage before kept. Its result is written to the shared work
folder before the next one starts, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costbook.llm import byte_bpe, contamination, language_id, line_dedup, ngram_join
from costbook.llm.common import stored


def keep_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with at least one letter. A missing lang becomes the likeliest learnt language.

    Text in a language that was not learnt stays, under the likeliest one too. If no document teaches a language, a missing lang stays null.
    """
    languages, weights = language_id.train(docs.where(~language_id.held_out()))
    if not languages:
        return docs.where("text rlike '\\\\p{L}'")
    found = language_id.identify(docs, languages, weights)
    known = found.where(F.col("lang_pred") != language_id.NO_LANGUAGE)
    return known.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that repeat earlier ones; those of which nothing is left go."""
    deduped = line_dedup.dedupe_lines(docs).where("n_removed = 0 or trim(text) <> ''")
    size = F.when(F.col("n_removed") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return deduped.withColumn("n_chars", size).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest doc_id of each group of near copies."""
    kept = ngram_join.similar_texts(spark, docs).where("group_id = doc_id").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    found = contamination.contamination(spark, docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(found.where("n_hit > 0").select("doc_id"), "doc_id", "left_anti")


def to_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with its language."""
    return byte_bpe.encode(spark, docs, keep=("lang",))


STAGES = [
    ("language_id", keep_languages),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("token_ids", to_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The token ids and language of all `documents` that pass every stage.

    Null texts and texts without a letter go in the first stage. An empty table gives an empty one. doc_id must be unique.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(spark, stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
