import random

import numpy as np

from costbook.llm import quality


def pages(seed, n):
    """Prose as good pages and menus of links as bad ones, with their labels."""
    rng = random.Random(seed)
    rows, labels = [], []
    for i in range(n):
        good = rng.random() < 0.6
        words = "the river rose slowly and people walked along its banks until evening came".split() if good else "HOME | LOGIN | 404 | CLICK | BUY | MENU".split()
        rows.append((" ".join(rng.choices(words, k=rng.randrange(10, 80))), "en", rng.choice("ab") if good else rng.choice("bc")))
        labels.append((i, int(good)))
    return rows, labels


def test_held_out_accuracy(spark, documents):
    rows, labels = pages(1, 400)
    docs = documents(rows)
    known = spark.createDataFrame([x for x in labels if x[0] % 2], "doc_id long, quality int")
    found = {r.doc_id: r for r in quality.score(docs, *quality.train(docs, known)).collect()}
    assert len(found) == 400
    assert np.mean([found[i].kept == bool(good) for i, good in labels if i % 2 == 0]) > 0.95


def test_every_document_without_a_label_can_teach(spark, documents, monkeypatch):
    rows, labels = pages(3, 60)
    docs = documents([*rows, *rows[:20]])
    known = spark.createDataFrame(labels[20:40], "doc_id long, quality int")
    models, _ = quality.train(docs, known)
    monkeypatch.setattr(quality, "SURE", 0.5)
    taught = [np.array([45]), np.array([], int)]
    found = {0: set(), 1: set()}
    for r in quality.surest(docs, known, models, taught).collect():
        found[r.pupil].add(r.doc_id)
    # Rows from 60 on are copies of the first 20.
    assert found[1] == {*range(20), *range(40, 60)}
    assert found[0] == found[1] - {45}
    every = spark.createDataFrame([(i, i % 2) for i in range(80)], "doc_id long, quality int")
    assert quality.surest(docs, every, models, taught).count() == 0
    assert len(quality.train(docs, every)[0]) == 2


def test_odd_rows(spark, documents):
    rows, labels = pages(2, 100)
    docs = documents([*rows, None, "", (None, None, "a"), "word " * 100_000])
    known = spark.createDataFrame([*labels, (100, None), (101, 1), (999, 0)], "doc_id long, quality int")
    found = quality.score(docs, *quality.train(docs, known)).collect()
    assert len(found) == 104
    assert all(0 <= r.score <= 1 for r in found)


def test_without_labels(spark, documents):
    docs = documents(["a text"])
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert [r.score for r in quality.score(docs, *quality.train(docs, none)).collect()] == [1.0]
    assert quality.score(documents([]), *quality.train(documents([]), none)).count() == 0
