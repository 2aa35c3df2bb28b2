import random
from collections import Counter

import duckdb
import pyarrow as pa
from pyspark.sql import functions as F

from costbook.llm import divergence


def found(spark, docs):
    return sorted(map(tuple, divergence.source_divergence(spark, docs).collect()))


def expected(folder):
    query = divergence.SOURCE_DIVERGENCE_SQL
    with duckdb.connect() as db:
        db.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{folder}/*.parquet')")
        return sorted(db.execute(query).fetchall())


def test_equals_a_comparison_of_every_term(spark, documents, tmp_path, monkeypatch):
    monkeypatch.setattr(divergence, "BLOCK_TERMS", 4)
    rng = random.Random(8)
    words = [f"{a}{b}" for a in "abcdeé" for b in ("A", "x", "ü", "日", "")]
    text = lambda: " ".join(rng.choice(words[: rng.randrange(2, 30)]) + rng.choice([" ", ",", "-7", "\n", "_"]) for _ in range(rng.randrange(12)))
    rows = [(text(), rng.choice(["en", "en", "de", None]), rng.choice(["s1", "s2", "s10", "é", None])) for _ in range(700)]
    rows += [(None, "en", "none"), ("", "fr", "one"), ("a b", "fr", "two"), ("a", "it", "only"), *[("b", "pl", "only")] * 30]
    docs = documents(rows)
    docs.write.parquet(f"{tmp_path}/docs")
    got = found(spark, docs.withColumn("term", F.lit(1)).withColumn("value", F.lit("x")))
    assert got == expected(f"{tmp_path}/docs")
    assert {r[2] for r in got} == {"pair", "term"} and ("fr", "one", "pair", "two", 0, 1) in got


def test_counts_passed_on_early_add_up(monkeypatch):
    rows = [("en", "s", "a B, c-a"), ("en", "s", "b a"), ("de", "s", "é"), ("en", "t", "")] * 5
    batch = pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows, strict=True)], ["lang", "source", "text"])

    def counted():
        total = Counter()
        for part in divergence._count_terms(iter([batch, batch])):
            for lang, source, term, n, docs in zip(*(x.to_pylist() for x in part.columns), strict=True):
                total[lang, source, term, "n"] += n
                total[lang, source, term, "docs"] += docs
        return total

    whole = counted()
    monkeypatch.setattr(divergence, "COUNTED_TERMS", 2)
    assert counted() == whole
    assert (whole["en", "s", "a", "n"], whole["en", "s", "a", "docs"]) == (30, 20)


def test_large_counts_are_exact(spark):
    rows = spark.createDataFrame([(3_000_000_000_000, 4_000_000_000_007, 9)], "n long, total long, terms long")
    price = rows.select(divergence._price(F.col("n"), F.col("total"), F.col("terms"))).first()[0]
    assert price == 1 + 10**9 * 3_000_000_000_005 // (4_000_000_000_007 + 45)


def test_empty_table(spark, documents):
    assert found(spark, documents([])) == []
