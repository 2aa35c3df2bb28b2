import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from costbook.llm import language_id

WORDS = {
    "en": "the cat with that this which house there through would thought when what".split(),
    "de": "und der nicht eine über schön zwischen straße wird auch können sich".split(),
    "fr": "les être où déjà français avec cette pour nous était quelque leçon".split(),
}


@pytest.fixture(scope="module")
def model(documents):
    return language_id.train(documents(sentences(1, 300)))


def sentences(seed, n):
    rng = random.Random(seed)
    langs = [rng.choice(list(WORDS)) for _ in range(n)]
    return [(" ".join(rng.choices(WORDS[lang], k=rng.randrange(5, 60))), lang, None) for lang in langs]


def test_held_out_accuracy(documents, model):
    rows = sentences(2, 200)
    found = language_id.identify(documents(rows).withColumn("score", F.lit("old")), *model).collect()
    assert np.mean([r.lang_pred == r.lang for r in found]) > 0.95
    assert all(0 <= r.score <= 1 for r in found)


def test_odd_texts(documents, model):
    texts = [None, "", "123 456!", "a", "the house " * 50_000]
    found = {r.doc_id: r.lang_pred for r in language_id.identify(documents(texts), *model).collect()}
    assert [found[i] for i in range(3)] == ["und"] * 3
    assert found[3] in WORDS and found[4] == "en"


def test_without_labels(documents):
    model = language_id.train(documents(["unlabelled text", None]))
    assert [r.lang_pred for r in language_id.identify(documents(["some text"]), *model).collect()] == ["und"]
    assert language_id.identify(documents([]), *model).count() == 0


def test_gradients_match_finite_differences(monkeypatch):
    monkeypatch.setattr(language_id, "UNITS", 3)
    rng = np.random.default_rng(4)
    codes, labels = rng.integers(1, 4, (6, 5)), np.array([0, 1, 1, 0, 1])
    alive = np.ones((6, 5), np.float32)
    alive[4:, 2] = 0
    w = {"c": np.zeros((2, 1))}
    for side in "fb":
        w |= {"x" + side: rng.normal(size=(6, 256)), "u" + side: rng.normal(size=(6, 3)), "v" + side: rng.normal(size=(2, 3))}

    def loss():
        chance = language_id._probabilities(w, *(language_id._read(w, s, codes, alive) for s in "fb"))
        return -(np.log(chance[:, labels, np.arange(5)]) * alive).sum() / alive.sum()

    grads = language_id._gradients(w, codes, alive, labels)
    for name, at in (("uf", (1, 2)), ("ub", (4, 0)), ("vf", (0, 1)), ("xb", (5, 2)), ("xf", (0, 1)), ("c", (1, 0))):
        step, kept = 0.02, w[name][at]
        w[name][at] = kept + step
        up = loss()
        w[name][at] = kept - step
        down = loss()
        w[name][at] = kept
        assert grads[name][at] == pytest.approx((up - down) / (2 * step), abs=2e-3)
