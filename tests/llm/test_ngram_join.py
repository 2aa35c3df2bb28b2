import random
import re

import pytest

from costbook.llm import ngram_join


def expected(texts):
    """Class, links and group of every document, from the exact similarity of all pairs."""
    sets = []
    for text in texts:
        words = re.findall(r"(?:[^\x00-\x7f]|[0-9a-z])+", (text or "").lower())
        sets.append(frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else None)
    first = {}
    classes = [i if s is None else first.setdefault(s, i) for i, s in enumerate(sets)]
    kinds = sorted(set(classes))
    links, group = dict.fromkeys(kinds, 0), {k: k for k in kinds}
    for x, a in enumerate(kinds):
        for b in kinds[x + 1 :]:
            if sets[a] and sets[b] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                links[a] += 1
                links[b] += 1
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    return {i: (c, links[c], group[c]) for i, c in enumerate(classes)}


def found(spark, docs):
    return {r.doc_id: (r.class_id, r.n_links, r.group_id) for r in ngram_join.similar_texts(spark, docs).collect()}


@pytest.mark.parametrize("block", [400_000, 500])
def test_equals_the_comparison_of_all_pairs(spark, documents, monkeypatch, block):
    monkeypatch.setattr(ngram_join, "BLOCK_NGRAMS", block)
    rng = random.Random(8)
    texts = []
    for _ in range(6):
        words = [f"w{rng.randrange(5000)}" for _ in range(150)]
        for edits in (0, 0, 1, 2, 3, 4, 5, 8):
            copy = list(words)
            for _ in range(edits):
                copy[rng.randrange(150)] = "édité"
            texts.append(" ".join(copy))
    texts += [None, "", "...", "...", "two words", "Two, words!", "a b c d e", "a b c d e f", texts[0].upper()]
    rng.shuffle(texts)
    assert found(spark, documents(texts)) == expected(texts)


def test_long_chains_become_one_group(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    got = {(r.a, r.b) for r in ngram_join.components(spark, edges).collect()}
    assert got == {(i, 0) for i in range(1, 41)} | {(101, 100)}


def test_pruning_keeps_pairs_at_the_threshold():
    least = ngram_join.least_matches()
    assert all(fewest < 0.8 * n for n, fewest in least.items())
    assert least[160] > 0.5 * 160


def test_empty_table(spark, documents):
    assert found(spark, documents([])) == {}
