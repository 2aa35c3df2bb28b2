import random

import pytest

from costbook.llm import repeats


def expected(texts):
    """Every document's removed runs and kept bytes, by looking up every window in turn."""
    seen, out = set(), {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        covered = bytearray(len(data))
        for at in range(len(data) - 99):
            window = data[at : at + 100]
            if window in seen:
                covered[at : at + 100] = b"\1" * 100
            seen.add(window)
        kept = bytes(x for x, c in zip(data, covered, strict=True) if not c)
        runs = sum(1 for a, b in zip(b"\0" + covered, covered, strict=False) if b and not a)
        out[i] = (len(data), sum(covered), runs, kept)
    return out


def found(spark, docs):
    return {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeats.remove_repeats(spark, docs).collect()}


def make_texts(seed):
    rng = random.Random(seed)
    fresh = lambda n: "".join(rng.choice("abcdefgh éü") for _ in range(n))
    shared = [fresh(n) for n in (99, 100, 101, 140, 400)]
    texts = [fresh(50).join(rng.sample(shared, 3)) + fresh(30) for _ in range(25)]
    texts += [None, "", "x" * 99, "x" * 100, "x" * 450, "ab" * 200, "ab" * 200, shared[3][5:115], texts[4], texts[4][20:]]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_a_lookup_of_every_window(spark, documents, seed):
    texts = make_texts(seed)
    assert found(spark, documents(texts)) == expected(texts)


def test_texts_longer_than_a_block(spark, documents, monkeypatch):
    monkeypatch.setattr(repeats, "BLOCK_BYTES", 256)
    texts = make_texts(3)
    raw = [(t or "").encode() for t in texts]
    bounds = repeats.np.cumsum([0, *map(len, raw)])
    data = repeats.np.frombuffer(b"".join(raw), repeats.np.uint8)
    cut = sum(len(repeats._runs(part, ends)[0]) for part, ends, _, _ in repeats._blocks(data, bounds))
    assert cut >= len(repeats._runs(data, bounds[1:])[0])
    assert found(spark, documents(texts)) == expected(texts)


def test_empty_table(spark, documents):
    assert found(spark, documents([])) == {}
