import random
import re

import pytest

from costbook.llm import contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def expected(texts, items):
    out = {}
    for i, text in enumerate(texts):
        own, hit, named = words(text), set(), set()
        for item_id, item in items:
            terms = words(item)
            size = min(10, len(terms))
            windows = {tuple(terms[k : k + size]) for k in range(len(terms) - size + 1)} if terms else set()
            for at in range(len(own)):
                if tuple(own[at : at + size]) in windows:
                    hit |= set(range(at, at + size))
                    named.add(str(item_id))
        out[i] = (len(own), len(hit), sorted(named))
    return out


@pytest.fixture(scope="module")
def benchmark(spark):
    return lambda rows: spark.createDataFrame(rows, "item_id long, text string")


def found(spark, docs, items):
    rows = contamination.contamination(spark, docs, items).collect()
    return {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in rows}


@pytest.mark.parametrize("parts", [1, 3])
def test_equals_a_search_of_every_window(spark, documents, benchmark, monkeypatch, parts):
    rng = random.Random(parts)
    word = lambda: rng.choice(["a", "B", "c3", "É", "über", "x", "the", "The"])
    prose = lambda n: rng.choice([" ", ", ", "-"]).join(word() for _ in range(n))
    items = [(i, prose(rng.choice([2, 5, 10, 11, 16]))) for i in range(12)]
    items += [(20, None), (21, ""), (22, "..."), (23, items[3][1]), (9, "a a a a a a a a a a a a"), (30, "never seen words")]
    texts = [prose(20) + " " + rng.choice(items[:12])[1] + " " + prose(9) for _ in range(40)]
    texts += [None, "", "!?", "a " * 60, "only clean text stands here"]
    if parts > 1:
        monkeypatch.setattr(contamination, "BROADCAST_TERMS", 4)
    assert found(spark, documents(texts), benchmark(items)) == expected(texts, items)


def test_proximity_matches(spark, documents, benchmark):
    items = benchmark([(1, "one two three four five six seven eight nine ten")])
    docs = documents(["one two three four WRONG six seven eight nine ten", "five five"])
    rows = contamination.find_phrases(spark, docs, items).collect()
    assert all(not r.exact and r.n_near == 9 for r in rows)


def test_items_with_a_replaced_word_are_near(spark, documents, benchmark):
    item = "one two three four five six seven eight nine ten"
    items = benchmark([(1, item), (2, "ten nine eight seven six five four three two one")])
    docs = documents([item.replace("five", "fifth"), item, "one two", item.replace("one two three", "a b c")])
    rows = contamination.contamination(spark, docs, items).where("doc_id <> 1").orderBy("doc_id").collect()
    # Without the original, the corpus lacks the replaced word.
    alone = contamination.contamination(spark, docs.where("doc_id = 0"), items).first()
    assert (alone.n_hit, alone.item_ids, alone.near_item_ids) == (0, [], ["1"])
    assert [(r.n_hit, r.item_ids) for r in rows] == [(0, [])] * 3
    assert [r.near_item_ids for r in rows][1:] == [[], []]


def test_empty_tables(spark, documents, benchmark):
    assert found(spark, documents([]), benchmark([(1, "a b")])) == {}
    assert found(spark, documents(["a b"]), benchmark([])) == {0: (2, 0, [])}
