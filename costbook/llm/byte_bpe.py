"""Byte-level BPE encoding and decoding in linear time.

The usual encoder merges the best-ranked pair again and again. That is fastest for words and other
short pieces of text, but its time grows with the square of the length. So a long piece is read
once: an Aho-Corasick automaton over the vocabulary (bytes mapped to Latin-1 characters) gives the
longest token at every position, and the encoder takes it if it is compatible with the token
before. Two tokens are compatible if merging their joint bytes gives just these two back; that
answer is memoised. Where no token fits, the encoder goes back to a shorter one. Positions that
failed are marked, so none is tried twice. The result is exactly that of the merges.
"""

from __future__ import annotations

import base64
import os
import struct
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: How the vocabulary's authors split text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"
#: Pieces that one Python worker keeps; it starts anew when they are full.
CACHED_PIECES = 100_000
#: Up to this many bytes the plain merges take less time than the search for compatible tokens.
SHORT_PIECE = 48
#: Answers on pairs of tokens that it keeps, 8 bytes each; a new one takes the place of one with the same slot.
PAIR_SLOTS = 1 << 20


def _ranks(rank_lines: bytes) -> dict[bytes, int]:
    """Ranks of all tokens in the lines of a rank file."""
    pairs = (line.split() for line in rank_lines.splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


class Encoder:
    """Encodes pieces of bytes with the ranks in the lines of a rank file."""

    def __init__(self, rank_lines: bytes):
        self.ranks = _ranks(rank_lines)
        self.trie = ahocorasick.Automaton()
        for token in self.ranks:
            self.trie.add_word(token.decode("latin-1"), len(token))
        self.trie.make_automaton()
        self.compatible = array("q", [-1]) * PAIR_SLOTS

    def merge(self, data: bytes) -> list[bytes]:
        """The plain merges: joins the pair of lowest rank until none is left. For short data."""
        rank, none = self.ranks.get, len(self.ranks)
        parts = [data[i : i + 1] for i in range(len(data))]
        pairs = [rank(data[i : i + 2], none) for i in range(len(data) - 1)]
        while pairs:
            best = min(pairs)
            if best == none:
                break
            at = pairs.index(best)
            parts[at] += parts.pop(at + 1)
            del pairs[at]
            # Only the pairs with the joined part have changed.
            if at:
                pairs[at - 1] = rank(parts[at - 1] + parts[at], none)
            if at < len(pairs):
                pairs[at] = rank(parts[at] + parts[at + 1], none)
        return parts

    def fits(self, before: bytes, token: bytes, rank: int) -> bool:
        """Whether `token` can follow `before` (empty: at the start); remembers the answer."""
        pair = (self.ranks[before] + 1 if before else 0) << 32 | rank
        slot = pair * 0x9E3779B1 % 0xFFFFFFFB & (PAIR_SLOTS - 1)
        known = self.compatible[slot]
        if known >> 1 == pair:
            return bool(known & 1)
        answer = self.merge(before + token) == [x for x in (before, token) if x]
        self.compatible[slot] = pair << 1 | answer
        return answer

    def encode(self, piece: bytes) -> list[int]:
        """Token ids of one piece."""
        ranks = self.ranks
        if piece in ranks:
            return [ranks[piece]]
        size = len(piece)
        if size <= SHORT_PIECE:
            return [ranks[token] for token in self.merge(piece)]
        longest = [0] * (size + 1)
        for end, length in self.trie.iter(piece.decode("latin-1")):
            longest[end + 1 - length] = length
        failed = set()
        chosen: list[bytes] = []
        before, at, length = b"", 0, longest[0]
        while at < size:
            while length:
                token = piece[at : at + length]
                rank = ranks.get(token)
                if rank is not None and at + length not in failed and self.fits(before, token, rank):
                    break
                length -= 1
            if length:
                chosen.append(token)
                before = token
                at += length
                length = longest[at]
            elif chosen:
                failed.add(at)
                length = len(chosen.pop())
                at -= length
                length -= 1
                before = chosen[-1] if chosen else b""
            else:
                raise ValueError("the vocabulary lacks a single byte")
        return [ranks[token] for token in chosen]


class _Pieces(dict):
    """Ids of pieces as packed 32-bit integers, encoded when first asked for."""

    def __init__(self, encoder: Encoder):
        self.encoder = encoder

    def __missing__(self, piece: str) -> bytes:
        ids = self.encoder.encode(piece.encode())
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(piece) <= 64:
            if len(self) >= CACHED_PIECES:
                self.clear()
            self[piece] = packed
        return packed


@lru_cache(maxsize=1)
def _pieces(rank_lines: bytes) -> _Pieces:
    """The encoder and cache of a Python worker."""
    return _Pieces(Encoder(rank_lines))


@lru_cache(maxsize=1)
def _tokens(rank_lines: bytes) -> dict[int, bytes]:
    """The bytes of every token id."""
    return {rank: token for token, rank in _ranks(rank_lines).items()}


def read_ranks(tokenizer_dir: str | None = None) -> bytes:
    """The lines of the rank file in `tokenizer_dir`, by default the folder in TOKENIZER_DIR."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as file:
        return file.read()


def encode(spark: SparkSession, docs: DataFrame, tokenizer_dir: str | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Token ids of every text: doc_id, n_tokens and ids (little-endian 32-bit integers).

    Null texts count as empty and have no tokens. Strings of special tokens are ordinary text.
    Columns of `docs` named in `keep` follow unchanged; all others are ignored.
    """
    ranks = spark.sparkContext.broadcast(read_ranks(tokenizer_dir))
    split = regex.compile(SPLIT)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _pieces(ranks.value)
        for batch in batches:
            ids = [b"".join(map(pieces.__getitem__, split.findall(x.as_py()))) for x in batch.column(1)]
            counts = pa.array([len(x) // 4 for x in ids], pa.int64())
            columns = [batch.column(0), counts, pa.array(ids, pa.binary()), *batch.columns[2:]]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids", *keep])

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), *keep)
    schema = StructType.fromDDL("doc_id long, n_tokens long, ids binary")
    return texts.mapInArrow(run, StructType(schema.fields + texts.schema.fields[2:]))


def decode(spark: SparkSession, encoded: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Adds `decoded`, the bytes that the `ids` of `encode` stand for."""
    ranks = spark.sparkContext.broadcast(read_ranks(tokenizer_dir))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _tokens(ranks.value)
        for batch in batches:
            texts = [b"".join(map(tokens.__getitem__, np.frombuffer(x.as_py(), "<u4").tolist())) for x in batch.column(2)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], [*batch.schema.names, "decoded"])

    return encoded.select("doc_id", "n_tokens", "ids").mapInArrow(
        run, "doc_id long, n_tokens long, ids binary, decoded binary"
    )


def token_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every text of `documents` encoded and decoded, with digests of the ids and the bytes."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return decode(spark, encode(spark, docs)).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )
