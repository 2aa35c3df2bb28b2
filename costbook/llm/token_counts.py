"""Numbers of tokens under a unigram vocabulary, without building the tokens.

An Aho-Corasick automaton lists every piece of the vocabulary that ends at each character.
Dynamic programming keeps the best score up to there and the number of pieces that reach it.
On equal scores the longest last piece wins, as in the tokenizer itself.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cache

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE = "▁"
MODEL_FILE = "piece_bpe_32k.model"
#: Score of a character without a piece, below that of the worst piece.
UNKNOWN_PENALTY = 10.0
CACHED_WORDS = 800_000
#: The first space after a word. Pieces hold spaces at their start only, so none goes across.
WORD_END = re.compile(" (?<=[^ ] )")


class PieceCounter(dict):
    """Numbers of pieces by word, counted when first asked for.

    A word comes without the space before it; if there were more, it starts with the others.
    `pieces` are lines of score, space and piece. A character that no piece covers counts as
    its UTF-8 bytes.
    """

    def __init__(self, pieces: bytes):
        self.trie = ahocorasick.Automaton()
        scores = []
        for line in pieces.decode().split("\n"):
            score, piece = line.split(" ", 1)
            scores.append(float(score))
            self.trie.add_word(piece, (len(piece), scores[-1]))
        self.trie.make_automaton()
        self.unknown = min(scores) - UNKNOWN_PENALTY

    def count(self, word: str) -> int:
        """Pieces in the best segmentation of `word`."""
        ending: list[list[tuple[int, float]]] = [[] for _ in range(len(word) + 1)]
        for last, piece in self.trie.iter(word):
            ending[last + 1].append(piece)
        best, pieces = [0.0], [0]
        for end in range(1, len(word) + 1):
            top, number, single = float("-inf"), 0, False
            for length, score in ending[end]:
                single |= length == 1
                if best[end - length] + score > top:
                    top, number = best[end - length] + score, pieces[end - length] + 1
            if not single and best[end - 1] + self.unknown > top:
                top, number = best[end - 1] + self.unknown, pieces[end - 1] + len(word[end - 1].encode())
            best.append(top)
            pieces.append(number)
        return pieces[-1]

    def __missing__(self, word: str) -> int:
        number = self.count(SPACE + word.replace(" ", SPACE))
        if len(word) <= 64:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = number
        return number

    def count_text(self, text: str) -> int:
        """Pieces in the best segmentation of a whole text, with a space put before it."""
        text = text.replace(SPACE, " ")
        single = "  " not in text and not text.startswith(" ")
        return sum(map(self.__getitem__, text.split(" ") if single else WORD_END.split(text)))


@cache
def _counter(pieces: bytes) -> PieceCounter:
    """One counter for each Python worker."""
    return PieceCounter(pieces)


def read_pieces(tokenizer_dir: str | None = None) -> bytes:
    """Scores and pieces of the vocabulary in `tokenizer_dir`, by default the folder in TOKENIZER_DIR.

    Control, byte and unknown symbols are no text and left out.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL_FILE)
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    special = (model.is_control, model.is_byte, model.is_unknown)
    usual = [i for i in range(model.get_piece_size()) if not any(f(i) for f in special)]
    return "\n".join(f"{model.get_score(i)!r} {model.id_to_piece(i)}" for i in usual).encode()


def count_tokens(spark: SparkSession, docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """doc_id and n_tokens of every text. Null and empty texts have none.

    A run of spaces belongs to the word after it, and no piece goes beyond a word. Other columns of `docs` are ignored.
    """
    pieces = spark.sparkContext.broadcast(read_pieces(tokenizer_dir))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(pieces.value)
        for batch in batches:
            counts = [counter.count_text(x) if x else 0 for x in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64())], ["doc_id", "n_tokens"])

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(run, "doc_id long, n_tokens long")


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts of all `documents`."""
    return count_tokens(spark, spark.read.parquet(f"{sf_dir}/documents.parquet"))
