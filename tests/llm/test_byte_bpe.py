import base64
import os
import random

import pytest
import tiktoken

from costbook.llm import byte_bpe


@pytest.fixture(scope="module")
def ranks(tmp_path_factory):
    """A small vocabulary: all bytes and some merges, written as a rank file."""
    tokens = [bytes([i]) for i in range(256)]
    tokens += [b"ab", b"bc", b"aa", b"abc", b"cab", b" a", b"aaaa", b"bcab", "é".encode(), b" ab", b"aab", b"  "]
    folder = tmp_path_factory.mktemp("ranks")
    (folder / byte_bpe.RANK_FILE).write_bytes(b"\n".join(base64.b64encode(t) + b" %d" % i for i, t in enumerate(tokens)))
    return folder


def library(folder):
    lines = byte_bpe.read_ranks(str(folder)).splitlines()
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})


def check(spark, documents, texts, folder):
    rows = byte_bpe.decode(spark, byte_bpe.encode(spark, documents(texts), str(folder)), str(folder)).collect()
    known = library(folder)
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        ids = known.encode_ordinary(text)
        assert row.n_tokens == len(ids)
        assert bytes(row.ids) == b"".join(i.to_bytes(4, "little") for i in ids)
        assert bytes(row.decoded) == text.encode()


def test_equals_the_library_on_a_small_vocabulary(spark, documents, ranks):
    rng = random.Random(2)
    texts = ["".join(rng.choices("aaabbbccé 1\n", k=rng.randrange(60))) for _ in range(300)]
    check(spark, documents, [*texts, None, "", "a" * 5000, "<|endoftext|>", "  \n  "], ranks)


def test_equals_the_library_on_a_public_vocabulary(spark, documents):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    rng = random.Random(4)
    texts = ["".join(chr(rng.choice([rng.randrange(32, 127), rng.randrange(32, 1500), 0x1F600])) for _ in range(80)) for _ in range(100)]
    check(spark, documents, [*texts, "It's 2024: naïve   users' data\t\n\nend ", "=" * 3000, "unbelievable" * 200], folder)


def test_words_are_merged_and_long_pieces_searched(ranks, monkeypatch):
    encoder, rng = byte_bpe.Encoder(byte_bpe.read_ranks(str(ranks))), random.Random(6)
    known = library(ranks)
    for size in (2, 20, byte_bpe.SHORT_PIECE, byte_bpe.SHORT_PIECE + 1, 100, 300):
        for _ in range(20):
            piece = "".join(rng.choices("abc", k=size))
            assert encoder.encode(piece.encode()) == known.encode_ordinary(piece)
    monkeypatch.setattr(encoder, "fits", None)
    assert encoder.encode(b"cabbacab") == known.encode_ordinary("cabbacab")


def test_empty_table(spark, documents, ranks):
    check(spark, documents, [], ranks)
