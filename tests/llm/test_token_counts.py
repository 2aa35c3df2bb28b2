import os
import random

import pytest

from costbook.llm.token_counts import SPACE, PieceCounter, count_tokens, read_pieces

PIECES = {SPACE: -3.0, "a": -2.0, "b": -2.5, SPACE + "a": -3.5, "ab": -3.0, "ba": -4.5, "aba": -5.0, "bb": -5.0, SPACE + "ab": -6.0}


def best(word):
    """Best score and piece count over all segmentations, the longest last piece on ties."""
    if not word:
        return 0.0, 0
    choices = []
    for size in range(len(word), 0, -1):
        if word[-size:] in PIECES:
            score, count = best(word[:-size])
            choices.append((score + PIECES[word[-size:]], count + 1))
    return max(choices, key=lambda x: x[0])


def test_equals_all_segmentations():
    counter = PieceCounter("\n".join(f"{score} {piece}" for piece, score in PIECES.items()).encode())
    rng = random.Random(1)
    for _ in range(300):
        word = "".join(rng.choices("ab", k=rng.randrange(10)))
        assert counter[word] == best(SPACE + word)[1], word


def test_unknown_characters_count_as_bytes():
    counter = PieceCounter("\n".join(f"{score} {piece}" for piece, score in PIECES.items()).encode())
    assert counter["é"] == 1 + 2
    assert counter["aéa"] == 1 + 2 + 1


def test_whole_texts(spark, documents):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    texts = ["the house stands", None, "", "naïve  日本 words", "word " * 20_000, "x" + " " * 8 + "y", "  if a:\n" + " " * 21 + "b  ", " ", "a▁ b"]
    counter = PieceCounter(read_pieces())
    expected = {i: counter.count(SPACE + text.replace(" ", SPACE)) if text else 0 for i, text in enumerate(texts)}
    assert expected[5] == 3
    assert {r.doc_id: r.n_tokens for r in count_tokens(spark, documents(texts)).collect()} == expected
    assert count_tokens(spark, documents([])).count() == 0
