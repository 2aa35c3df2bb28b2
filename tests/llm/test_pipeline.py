import os
import random

import pytest

import corpus_pipeline
from costbook.llm import byte_bpe


def test_stages_keep_clean_documents_and_drop_the_rest(spark, tmp_path):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    rng = random.Random(6)
    prose = lambda n: " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(n))
    passage, footer = prose(30), "\n".join(prose(6) for _ in range(3))
    texts = [prose(80) for _ in range(30)]
    texts += [texts[3], texts[4] + " end", f"{prose(20)} {passage} {prose(20)}", None, "12 34", f"{prose(40)}\n{footer}", f"{prose(41)}\n{footer}"]
    rows = [(i, text, "en", "web", len(text or "")) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = {r.doc_id: bytes(r.ids) for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert sorted(found) == [*range(30), 35, 36]
    last = byte_bpe.encode(spark, spark.createDataFrame([(0, texts[36].split("\n")[0])], "doc_id long, text string")).first()
    assert found[36] == bytes(last.ids)


def test_documents_without_any_known_language_stay(spark, documents):
    docs = documents(["the house stands", None, "", "12 34", "日本", "é"])
    kept = corpus_pipeline.keep_languages(spark, docs, "").collect()
    assert sorted((r.doc_id, r.text, r.lang) for r in kept) == [(0, "the house stands", None), (4, "日本", None), (5, "é", None)]
