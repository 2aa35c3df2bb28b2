import random
from collections import Counter

import duckdb
import pyarrow as pa
from pyspark.sql import functions as F

from costbook.llm import collocations


def found(spark, docs):
    return sorted(map(tuple, collocations.collocations(spark, docs).collect()))


def expected(folder):
    query = collocations.COLLOCATIONS_SQL
    with duckdb.connect() as db:
        db.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{folder}/*.parquet')")
        return sorted(db.execute(query).fetchall())


def test_equals_a_count_of_every_phrase(spark, documents, tmp_path):
    rng = random.Random(9)
    words = ["a", "B", "c", "é", "New", "York", "new york", "new york city hall", "x-y", "_", "日本", *"defghijklmnop"]
    text = lambda n: "".join(rng.choice(words[: rng.randrange(3, 25)]) + rng.choice([" "] * 9 + ["\t", "  ", ". ", ",", "\n", "!?", "\r\n"]) for _ in range(n))
    rows = [(text(rng.randrange(30)), rng.choice(["en", "en", "de", None]), None) for _ in range(900)]
    rows += [("the end of the line. " * 40, "fr", None), ("z " * 500, "it", None), (None, "en", None), ("", None, None), (" . ", "pl", None)]
    docs = documents(rows)
    docs.write.parquet(f"{tmp_path}/docs")
    got = found(spark, docs.withColumn("phrase", F.lit(1)).withColumn("n", F.lit("x")))
    assert got == expected(f"{tmp_path}/docs")
    assert {r[0] for r in got} == {"en", "de", "und", "fr", "it"}


def test_pairs_let_through_by_mistake_change_nothing(spark, documents, monkeypatch):
    rng = random.Random(10)
    docs = documents([(" ".join(rng.choices("abcdefghijklmnopqrstuvw", k=40)), "en", None) for _ in range(400)])
    exact = found(spark, docs)
    monkeypatch.setattr(collocations, "MAP_BITS", 64)
    assert exact and found(spark, docs) == exact


def test_blocks_do_not_change_the_pairs(monkeypatch):
    rows = [("en", "a b c. d e"), ("de", "a b"), ("en", "e a b"), ("en", ""), ("en", "b c")] * 9
    batch = pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows, strict=True)], ["lang", "text"])

    def counted():
        total = Counter()
        for part in collocations._count(2, None)(iter([batch])):
            total.update(dict(zip(*(x.to_pylist() for x in part.columns), strict=True)))
        return total

    whole = counted()
    monkeypatch.setattr(collocations, "BLOCK_BYTES", 7)
    assert counted() == whole and sorted(whole.values()) == [9, 9, 9, 18, 18]


def test_empty_table(spark, documents):
    assert found(spark, documents([])) == []
