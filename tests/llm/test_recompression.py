import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from costbook.llm import recompression


def expected(texts):
    """Counts every window of 35 words, then removes the words of those that occur twice."""
    words = [(x or "").translate(dict.fromkeys(range(9, 14), " ")).split(" ") for x in texts]
    words = [[w for w in x if w] for x in words]
    windows = lambda x: [tuple(x[i : i + 35]) for i in range(len(x) - 34)]
    seen = Counter(w for x in words for w in windows(x))
    out = {}
    for i, x in enumerate(words):
        gone = {at + k for at, w in enumerate(windows(x)) if seen[w] > 1 for k in range(35)}
        out[i] = (len(x), len(gone), " ".join(w for k, w in enumerate(x) if k not in gone))
    return out


def found(spark, docs):
    return {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in recompression.remove_shared_passages(spark, docs).collect()}


def make_texts(seed):
    rng = random.Random(seed)
    fresh = lambda n: " ".join(rng.choice(["a", "b", "é", "dd", "e f", "g.", "H", "h"]) for _ in range(n))
    shared = [fresh(n) for n in (34, 35, 36, 50, 120)]
    texts = [f"{fresh(20)} {rng.choice(shared)}\n{fresh(9)}\t{rng.choice(shared)} {fresh(5)}" for _ in range(40)]
    texts += [None, "", " \n ", "x " * 34, "x " * 35, "x " * 36, "y " * 200, "p q " * 40, "p q " * 60, "ha ha ho " * 50]
    texts += [texts[3], texts[4] + " end", fresh(3000), shared[4], f"{fresh(10)} {'x ' * 80}{fresh(60)}"]
    return texts


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_a_count_of_every_window(spark, documents, seed):
    texts = make_texts(seed)
    assert found(spark, documents(texts)) == expected(texts)


def test_equal_windows_have_equal_symbols():
    rng = np.random.default_rng(3)
    words = recompression._mix(rng.integers(0, 4, 20_000).astype(np.uint64))
    words[5_000:5_100] = words[0]
    words[9_000:9_300] = words[100:400]
    text = np.repeat(np.arange(40), 500)
    symbol, first, count, tags = recompression._stretches(words, text)
    assert count.sum() == 40 * (500 - 34)
    windows = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
    by_tag = dict()
    for tag, name in zip(tags[windows], np.repeat(symbol, count), strict=True):
        assert by_tag.setdefault(tag, name) == name


def test_blocks_do_not_change_the_stretches(monkeypatch):
    texts = [(x or "").encode() for x in make_texts(4)]
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts))), pa.array(texts)], ["doc_id", "text"])
    rows = lambda: sorted(zip(*(sum((x.column(i).to_pylist() for x in recompression._find_stretches(iter([batch]))), []) for i in range(4)), strict=True))
    whole = rows()
    monkeypatch.setattr(recompression, "BLOCK_BYTES", 500)
    assert whole and rows() == whole


def test_empty_table_and_other_columns(spark, documents):
    assert found(spark, documents([])) == {}
    docs = documents(["a b"]).withColumn("at", F.lit("x")).withColumn("kept", F.lit(1))
    assert found(spark, docs) == {0: (2, 0, "a b")}
