"""Language identification with a bidirectional gated recurrent network over bytes.

Texts are cut into short stretches of bytes. One recurrent layer reads each stretch forwards
and one backwards, and both states together give the language probabilities at every byte. A
document's probabilities are the mean over all its bytes. The network is trained in numpy by
backpropagation through time, on a bounded sample of labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costbook.llm.common import bounded_sample, row_blocks, text_bytes

STRETCH = 64
UNITS = 8
#: Labelled documents in the training sample, and stretches taken from each, evenly spaced.
SAMPLE_DOCS = 3_000
STRETCHES = 6
STEPS = 250
BATCH = 256
#: What a document without a letter is called.
NO_LANGUAGE = "und"
BLOCK_BYTES = 1 << 20

Weights = dict[str, np.ndarray]


def _read(w: Weights, side: str, codes: np.ndarray, alive: np.ndarray | None, keep: list | None = None) -> np.ndarray:
    """States (steps, units, rows) of one layer over `codes` (steps, rows).

    An update gate mixes the state before with a candidate; there is no reset gate, which
    halves the work and costs no accuracy here. Where `alive` is 0 the state stays zero.
    `keep` receives what backpropagation needs.
    """
    state = np.zeros((UNITS, codes.shape[1]), np.float32)
    states = np.empty((len(codes), *state.shape), np.float32)
    for t in range(len(codes)) if side == "f" else range(len(codes) - 1, -1, -1):
        gates = np.take(w["x" + side], codes[t], axis=1)
        gates += w["u" + side] @ state
        np.tanh(gates, out=gates)
        update, candidate = 0.5 * gates[:UNITS] + 0.5, gates[UNITS:]
        new = state - candidate
        new *= update
        new += candidate
        if alive is not None:
            new *= alive[t]
        if keep is not None:
            keep.append((t, state, update, candidate))
        states[t] = state = new
    return states


def _probabilities(w: Weights, forward: np.ndarray, backward: np.ndarray) -> np.ndarray:
    """Language probabilities (steps, languages, rows) at every byte."""
    score = w["vf"] @ forward + w["vb"] @ backward + w["c"]
    score = np.exp(score - score.max(1, keepdims=True))
    return score / score.sum(1, keepdims=True)


def _gradients(w: Weights, codes: np.ndarray, alive: np.ndarray, labels: np.ndarray) -> Weights:
    """Gradients of the mean cross-entropy at every byte."""
    kept: dict[str, list] = {"f": [], "b": []}
    states = {side: _read(w, side, codes, alive, kept[side]) for side in "fb"}
    error = _probabilities(w, states["f"], states["b"])
    error[:, labels, np.arange(len(labels))] -= 1
    error *= alive[:, None] / alive.sum()
    grads = {k: np.zeros_like(v) for k, v in w.items()}
    grads["c"] = error.sum((0, 2))[:, None]
    for side in "fb":
        grads["v" + side] = np.einsum("tlr,tur->lu", error, states[side])
        given = np.empty((len(codes), 2 * UNITS, len(labels)), np.float32)
        later = np.zeros_like(states[side][0])
        for t, state, update, candidate in reversed(kept[side]):
            later = (later + w["v" + side].T @ error[t]) * alive[t]
            given[t, :UNITS] = later * (state - candidate) * 2 * update * (1 - update)
            given[t, UNITS:] = later * (1 - update) * (1 - candidate**2)
            grads["u" + side] += given[t] @ state.T
            later = later * update + w["u" + side].T @ given[t]
        for row in range(2 * UNITS):
            grads["x" + side][row] = np.bincount(codes.ravel(), given[:, row].ravel(), 256)
    return grads


def train_network(codes: np.ndarray, labels: np.ndarray, languages: int, steps: int = STEPS) -> Weights:
    """Fit the network to stretches `codes` (rows, STRETCH) padded with zeros, by Adam."""
    rng = np.random.default_rng(7)
    w: Weights = {"c": np.zeros((languages, 1), np.float32)}
    for side in "fb":
        w["x" + side] = rng.normal(0, 0.3, (2 * UNITS, 256)).astype(np.float32)
        w["u" + side] = rng.normal(0, 0.3, (2 * UNITS, UNITS)).astype(np.float32)
        w["v" + side] = rng.normal(0, 0.3, (languages, UNITS)).astype(np.float32)
    mean = {k: np.zeros_like(v) for k, v in w.items()}
    square = {k: np.zeros_like(v) for k, v in w.items()}
    for step in range(1, steps + 1):
        rows = rng.integers(0, len(codes), BATCH)
        batch = codes[rows].T
        grads = _gradients(w, batch, (batch > 0).astype(np.float32), labels[rows])
        rate = 0.02 * min(1.0, 2 * (1 - step / (steps + 1)))
        for k, grad in grads.items():
            mean[k] += 0.1 * (grad - mean[k])
            square[k] += 0.01 * (grad**2 - square[k])
            w[k] -= rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)
    return w


def _stretches(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, start and first new byte of the stretches that cover every row.

    The last stretch of a row is moved back to end with it, so only rows shorter than a
    stretch need padding; bytes that the stretch before has covered don't count again.
    """
    sizes = np.diff(bounds)
    counts = -(-sizes // STRETCH)
    row = np.repeat(np.arange(len(sizes)), counts)
    nth = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    fresh = bounds[row] + nth * STRETCH
    return row, np.maximum(np.minimum(fresh, bounds[row + 1] - STRETCH), bounds[row]), fresh


def predict(w: Weights, raw: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Mean language probabilities (rows, languages) of the texts in `raw`; 0 for empty ones."""
    sums = np.zeros((len(bounds) - 1, len(w["c"])))
    row, start, fresh = _stretches(bounds)
    short = bounds[row + 1] - start < STRETCH
    for padded in (False, True):
        chosen = np.flatnonzero(short == padded)
        for part in np.array_split(chosen, max(1, -(-len(chosen) // 2048))):
            if not len(part):
                continue
            at = start[part] + np.arange(STRETCH)[:, None]
            inside = at < bounds[row[part] + 1]
            codes = raw[np.minimum(at, len(raw) - 1)] * inside
            alive = inside.astype(np.float32) if padded else None
            chance = _probabilities(w, _read(w, "f", codes, alive), _read(w, "b", codes, alive))
            pooled = np.einsum("tlr,tr->rl", chance, (inside & (at >= fresh[part])).astype(np.float32))
            for language in range(sums.shape[1]):
                sums[:, language] += np.bincount(row[part], pooled[:, language], len(sums))
    return sums / np.maximum(np.diff(bounds), 1)[:, None]


def _sample_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (lang, text) to a few evenly spaced stretches of each text."""
    for batch in batches:
        langs, out = [], []
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            data = text.encode()
            for at in np.unique(np.linspace(0, max(0, len(data) - STRETCH), STRETCHES).astype(int)):
                langs.append(lang)
                out.append(data[at : at + STRETCH].ljust(STRETCH, b"\0"))
        yield pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(out, pa.binary())], ["lang", "data"])


def train(labelled: DataFrame, sample_docs: int = SAMPLE_DOCS) -> tuple[list[str], Weights]:
    """Languages and network learnt from `sample_docs` rows with doc_id, text and lang.

    Rows without text or lang teach nothing; without any labelled row there are no languages.
    """
    usable = labelled.where("lang is not null and text rlike '\\\\p{L}'")
    sample = bounded_sample(usable, "doc_id", sample_docs).select("lang", "text")
    table = sample.mapInArrow(_sample_stretches, "lang string, data binary").toPandas().sort_values(["lang", "data"])
    languages = sorted(table["lang"].unique())
    if not languages:
        return [], {}
    codes = np.frombuffer(b"".join(table["data"]), np.uint8).reshape(-1, STRETCH)
    labels = np.searchsorted(languages, table["lang"].to_numpy(object))
    return languages, train_network(codes, labels, len(languages))


def identify(docs: DataFrame, languages: list[str], weights: Weights) -> DataFrame:
    """`docs` with lang_pred and score (0 to 1), read from the whole `text` alone.

    Texts that are null or have no letter are `und` with score 0, as is every text if no
    language was learnt. Columns of `docs` keep their values; any of the same names are replaced.
    """
    docs = docs.drop("lang_pred", "score")
    names = [*docs.columns, "lang_pred", "score"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(names.index("text"))
            raw, bounds = text_bytes(column)
            best, score = [NO_LANGUAGE] * len(column), np.zeros(len(column))
            for i, j in row_blocks(bounds, BLOCK_BYTES) if languages else ():
                part = predict(weights, raw[bounds[i] : bounds[j]], bounds[i : j + 1] - bounds[i])
                for k, text in enumerate(column[i:j].to_pylist(), i):
                    if text and any(map(str.isalpha, text)):
                        best[k] = languages[part[k - i].argmax()]
                        score[k] = min(1.0, part[k - i].max())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(best, pa.string()), pa.array(score)], names)

    schema = docs.withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema
    return docs.mapInArrow(run, schema)


def held_out():
    """Whether a document is kept from training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every text of `documents`, learnt from those that aren't held out."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = train(docs.where(~held_out()))
    found = identify(docs.select("doc_id", "text"), *model)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
