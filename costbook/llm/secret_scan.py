"""Secrets in text: fixed patterns, and random strings told apart by character Markov models.

Two first-order Markov models give the probability of each character after the one before:
one for random strings (keys, hashes), one for ordinary identifiers and words. A long token
counts as a secret if the log-likelihood ratio of the two models exceeds a threshold in any long
enough stretch of it, so a path or name joined to a key doesn't hide the key. Both
models learn from labelled samples: values that the fixed patterns find are random strings,
all other tokens are ordinary.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costbook.llm.common import bounded_sample

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
#: Characters of the shortest stretch that can be a random string.
STRETCH = 20
TOKEN = re.compile(rf"[A-Za-z0-9+/_=-]{{{STRETCH},}}")
WORD = re.compile(r"[A-Za-z0-9+/_=-]{4,}")
KINDS = ("assign", "access", "hex", "random")
#: Documents that the models learn from.
SAMPLE_DOCS = 4_000
#: Log-likelihood ratio from which a stretch counts as random.
MIN_RATIO = 12.0
#: Weight of the overall character frequencies in each character's followers, in pairs.
PRIOR_PAIRS = 30.0

_SPANS = "doc_id long, spans array<struct<kind:string,start:int,end:int>>"


def _known(text: str) -> list[tuple[int, int, int, int]]:
    """Spans of the fixed patterns as (start, kind, end, start of the value), sorted."""
    found = [(m.start(), 0, m.end(), m.start(2)) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 12]
    found += [(m.start(), 1, m.end(), m.start()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end(), m.start()) for m in HEX.finditer(text)]
    return sorted(found)


def _pairs(tokens: list[str]) -> np.ndarray:
    """Codes (before * 128 + after) of all neighbouring characters within the tokens."""
    data = np.frombuffer("\n".join(tokens).encode(), np.uint8).astype(np.int64)
    codes = data[:-1] * 128 + data[1:]
    return codes[(data[:-1] != 10) & (data[1:] != 10)]


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Labelled character pairs of a partition: (random, pair, n)."""
    counts = np.zeros((2, 128 * 128), np.int64)
    for batch in batches:
        for text in batch.column(0).to_pylist():
            known = _known(text)
            values = [text[value:end] for _, _, end, value in known if text[value:end].isascii()]
            last, rest = 0, []
            for start, _, end, _ in known:
                rest.append(text[last:start])
                last = max(last, end)
            words = WORD.findall(" ".join([*rest, text[last:]]))
            for label, tokens in enumerate((words, values)):
                if tokens:
                    counts[label] += np.bincount(_pairs(tokens), minlength=128 * 128)
    label, pair = np.nonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(x) for x in (label, pair, counts[label, pair])], ["random", "pair", "n"])


def train(docs: DataFrame, sample_docs: int = SAMPLE_DOCS) -> np.ndarray:
    """Log-likelihood ratio (random against ordinary) of each character after each other.

    Learns from `sample_docs` documents. After a character that the samples lack, a model falls
    back to how often each character occurs at all; without samples it is uniform. Separators
    never speak for a random string, as they also join ordinary words to paths and names.
    """
    sample = bounded_sample(docs, "doc_id", sample_docs).select(F.coalesce("text", F.lit("")).alias("text"))
    counted = sample.mapInArrow(_count_pairs, "random long, pair long, n long")
    counts = np.zeros((2, 128 * 128))
    for row in counted.groupBy("random", "pair").agg(F.sum("n").alias("n")).collect():
        counts[row.random, row.pair] = row.n
    counts = counts.reshape(2, 128, 128)
    used = np.array([bool(WORD.fullmatch(chr(i) * 4)) for i in range(128)])
    overall = (counts.sum(1, keepdims=True) + 0.5) * used
    smoothed = counts + PRIOR_PAIRS * overall / overall.sum(2, keepdims=True)
    chance = np.log(np.where(smoothed > 0, smoothed / smoothed.sum(2, keepdims=True), 1.0))
    ratios = chance[1] - chance[0]
    plain = np.array([chr(i).isalnum() for i in range(128)])
    return np.where(plain[:, None] & plain, ratios, np.minimum(ratios, 0.0))


def best_stretch(ratios: np.ndarray) -> float:
    """Largest sum over neighbouring pairs of a token, for stretches of at least STRETCH characters."""
    sums = np.concatenate(([0.0], np.cumsum(ratios)))
    return float((sums[STRETCH - 1 :] - np.minimum.accumulate(sums[: len(sums) - STRETCH + 1])).max())


def _covered(spans: list[tuple[int, int, int, int]]) -> tuple[list[int], list[int]]:
    """Starts and ends of the stretches that sorted spans cover together."""
    starts, ends = [], []
    for start, _, end, _ in spans:
        if ends and start <= ends[-1]:
            ends[-1] = max(ends[-1], end)
        else:
            starts.append(start)
            ends.append(end)
    return starts, ends


def find_secrets(docs: DataFrame, ratios: np.ndarray, min_ratio: float = MIN_RATIO) -> DataFrame:
    """The secrets of every text: doc_id and spans (kind, start, end), by start and kind.

    Positions count code points; ends are exclusive. Spans of the kind `random` come from the
    Markov models, cover the whole token and never overlap the others. Null and empty texts have none. Other columns
    of `docs` are ignored.
    """
    table = ratios.ravel()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text in batch.column(1).to_pylist():
                found = sorted(_known(text))
                starts, ends = _covered(found)
                for m in TOKEN.finditer(text):
                    after = bisect_right(ends, m.start())
                    free = after == len(ends) or starts[after] >= m.end()
                    if free and best_stretch(table[_pairs([m[0]])]) > min_ratio:
                        found.append((m.start(), 3, m.end(), m.start()))
                out.append([{"kind": KINDS[kind], "start": start, "end": end} for start, kind, end, _ in sorted(found)])
            spans = pa.array(out, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))
            yield pa.RecordBatch.from_arrays([batch.column(0), spans], ["doc_id", "spans"])

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(run, _SPANS)


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in all `documents`: counts of each kind, and the spans as text."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    found = find_secrets(docs, train(docs))

    def count(kind: str):
        return F.size(F.filter("spans", lambda x: x.kind == kind)).cast("long")

    def joined(spans):
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x.kind, x.start, x.end)), ",")

    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in KINDS[:3]),
        F.sha2(joined(F.filter("spans", lambda x: x.kind != "random")), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
        count("random").alias("n_random"),
    )
