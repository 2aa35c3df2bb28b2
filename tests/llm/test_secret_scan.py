"""All keys and passwords here are made up for the tests."""

import time

import numpy as np

from costbook.llm import secret_scan

KEY = "qX7vR2mK9pL4wZ8tB3nY"


def spans(docs, ratios):
    return {r.doc_id: [tuple(s) for s in r.spans] for r in secret_scan.find_secrets(docs, ratios).collect()}


def test_fixed_patterns(documents):
    texts = [
        f'password = "{KEY}"', "token: short", "AKIA" + "A" * 14, "AKIA" + "A" * 13, "0123456789abcdef", "0123456789abcde",
        None, "", "é PASSWORD:" + KEY,
    ]
    found = spans(documents(texts), np.zeros((128, 128)))
    assert found == {
        0: [("assign", 0, 32)], 1: [], 2: [("access", 0, 18)], 3: [], 4: [("hex", 0, 16)], 5: [], 6: [], 7: [],
        8: [("assign", 2, 31)],
    }


def test_models_tell_random_strings_from_identifiers(documents):
    rng = np.random.default_rng(3)
    letters = np.array(list("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"))
    keys = ["".join(rng.choice(letters, 32)) for _ in range(400)]
    words = np.array("account customer payment balance ledger monthly report position currency total".split())
    names = ["_".join(rng.choice(words, 4)) for _ in range(400)]
    train = [f"{name} uses secret={key} for {name}" for key, name in zip(keys[:300], names[:300], strict=True)]
    ratios = secret_scan.train(documents(train))
    found = spans(documents([f"see {x} there" for x in keys[300:] + names[300:]]), ratios)
    hits = [any(kind == "random" for kind, _, _ in found[i]) for i in range(200)]
    assert np.mean(hits[:100]) > 0.95
    assert np.mean(hits[100:]) < 0.05
    paths = ["/" + "/".join(rng.choice(words, 25)) + "/" for _ in range(100)]
    joined = [path + key for path, key in zip(paths, keys[300:], strict=True)] + [f"client_credential={key}" for key in keys[300:]]
    found = spans(documents([f"see {x} there" for x in joined + paths]), ratios)
    hits = [found[i] == [("random", 4, 4 + len(x))] for i, x in enumerate(joined)]
    assert np.mean(hits[:100]) > 0.95 and np.mean(hits[100:]) > 0.95
    assert np.mean([found[i] != [] for i in range(200, 300)]) < 0.05


def test_a_long_list_of_hashes_and_keys_takes_seconds(documents):
    text = f"{'0123456789abcdef' * 2} secret={'ab12' * 8} {KEY}{KEY}\n" * 60_000
    started = time.monotonic()
    found = spans(documents([text]), np.ones((128, 128)))[0]
    assert time.monotonic() - started < 60
    assert [kind for kind, _, _ in found[:4]] == ["hex", "assign", "hex", "random"] and len(found) == 4 * 60_000


def test_empty_table(documents):
    assert spans(documents([]), secret_scan.train(documents([]))) == {}
