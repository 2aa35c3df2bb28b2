"""Quality classifier trained by co-training on two views of a document.

One classifier sees the text's content: its hashed byte trigrams and how they and its words
repeat. The other sees the page's metadata: source, language, length and layout. Over several
rounds, each labels the unlabelled documents of the whole corpus that it is surest about, and the other
learns from them. Both are then calibrated on labelled documents that neither has seen, and
their log-odds are added.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from costbook.llm.common import bounded_sample, row_blocks, text_bytes

#: Labelled documents that the classifiers learn from.
SAMPLE_DOCS = 6_000
ROUNDS = 4
#: Documents of each quality that a view labels for the other in a round, if it is at least so sure.
TAUGHT_DOCS, SURE = 150, 0.95
BUCKETS = 256
BLOCK_BYTES = 1 << 20
KEPT_FROM = 0.5


def content_view(raw: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Features of the bytes of each text; empty texts have zeros."""
    rows = len(bounds) - 1
    row = np.repeat(np.arange(rows), np.diff(bounds))
    data = raw.astype(np.int64)
    code = np.zeros(len(data), np.int64)
    code[:-2] = (data[:-2] * 0x9E37 + data[1:-1] * 0x79B1 + data[2:] * 0x85EB) >> 4
    counts = np.bincount(row * BUCKETS + code % BUCKETS, minlength=rows * BUCKETS).reshape(rows, BUCKETS)
    size = np.maximum(np.diff(bounds), 1)[:, None]
    share = counts / size
    spread = -(share * np.log(np.maximum(share, 1e-9))).sum(1)
    kinds = [(data >= 65) & (data <= 90), (data >= 48) & (data <= 57), (data < 65) & (data > 32), data <= 32, data == 124]
    mixed = [np.bincount(row[kind], minlength=rows) / size[:, 0] for kind in kinds]
    peaks = np.sort(share, 1)[:, -8:]
    return np.column_stack((np.sqrt(share), spread, spread**2 / 10, peaks, *mixed, *(np.sqrt(x) for x in mixed)))


def metadata_view(sources: list, langs: list, raw: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Features of each page's source, language, length and lines."""
    out = np.zeros((len(sources), 52))
    lines = np.add.reduceat(np.append(raw == 10, False).astype(np.int64), bounds[:-1]) * (np.diff(bounds) > 0) + 1
    for i, (source, lang) in enumerate(zip(sources, langs, strict=True)):
        out[i, zlib.crc32((source or "").encode()) % 32] = 1
        out[i, 32 + zlib.crc32((lang or "").encode()) % 16] = 1
    size = np.log1p(np.diff(bounds))
    out[:, 48:] = np.column_stack((size, np.log(lines), size - np.log(lines), (size - 6) ** 2))
    return out


def _views(batch: pa.RecordBatch) -> Iterator[tuple[int, int, list[np.ndarray]]]:
    """Both views of the rows (source, lang, text) of a batch, block by block."""
    raw, bounds = text_bytes(batch.column(2))
    sources, langs = batch.column(0).to_pylist(), batch.column(1).to_pylist()
    for i, j in row_blocks(bounds, BLOCK_BYTES):
        data, own = raw[bounds[i] : bounds[j]], bounds[i : j + 1] - bounds[i]
        yield i, j, [content_view(data, own), metadata_view(sources[i:j], langs[i:j], data, own)]


@dataclass
class Classifier:
    """Logistic regression on standardised features, with its calibration."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float = 1.0
    shift: float = 0.0

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        """Calibrated log-odds of good quality."""
        return self.slope * ((x - self.mean) / self.scale @ self.weights + self.bias) + self.shift


def _chance(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * log_odds) + 0.5


def fit(x: np.ndarray, y: np.ndarray, steps: int = 200, decay: float = 1e-3) -> Classifier:
    """Fit a classifier by gradient descent with momentum scaled per weight (Adam)."""
    mean, scale = x.mean(0), x.std(0) + 1e-3
    z = np.column_stack(((x - mean) / scale, np.ones(len(x)))).astype(np.float32)
    w, m, v = np.zeros((3, z.shape[1]), np.float32)
    for step in range(1, steps + 1):
        grad = z.T @ (_chance(z @ w) - y).astype(np.float32) / len(y) + decay * w
        m, v = 0.9 * m + 0.1 * grad, 0.99 * v + 0.01 * grad**2
        w = w - 0.05 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return Classifier(mean, scale, w[:-1], float(w[-1]))


def co_train(labelled: list[np.ndarray], y: np.ndarray, teach) -> tuple[list[Classifier], float]:
    """Both classifiers, calibrated, and the log-odds of good quality among the labelled rows.

    `labelled` holds the same rows in both views. `teach(models, taught)` gives what each view learns from the
    other: doc_ids, features and labels. Every fifth labelled row is kept for calibration.
    """
    held = np.arange(len(y)) % 5 == 4
    seen = [[x[~held]] for x in labelled]
    known = [[y[~held]], [y[~held]]]
    taught = [np.zeros(0, np.int64)] * 2
    for _ in range(ROUNDS):
        models = [fit(np.concatenate(x), np.concatenate(t)) for x, t in zip(seen, known, strict=True)]
        for view, (ids, features, labels) in enumerate(teach(models, taught)):
            if len(ids):
                taught[view] = np.append(taught[view], ids)
                seen[view].append(features)
                known[view].append(labels)
    models = [fit(np.concatenate(x), np.concatenate(t)) for x, t in zip(seen, known, strict=True)]
    for model, x in zip(models, labelled, strict=True):
        if 0 < y[held].sum() < held.sum():
            raw = model.log_odds(x[held])[:, None]
            line = fit(raw, y[held], decay=1e-2)
            slope = float(line.weights[0] / line.scale[0])
            model.slope, model.shift = slope, float(line.bias - slope * line.mean[0])
    good = (y.sum() + 1) / (len(y) + 2)
    return models, float(np.log(good / (1 - good)))


def surest(docs: DataFrame, labels: DataFrame, models: list[Classifier], taught: list[np.ndarray]) -> DataFrame:
    """The documents without a label that each view teaches the other: doc_id, pupil (the other view) and quality.

    All documents are scored. Of exact copies one is taken; documents in `taught[pupil]` are not taken again.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, copies = batch.column("doc_id").to_numpy(), batch.column("copy").to_numpy()
            for i, j, views in _views(batch.select(["source", "lang", "text"])):
                for pupil, teacher in ((0, 1), (1, 0)):
                    odds = models[teacher].log_odds(views[teacher])
                    sure = (np.abs(odds) >= np.log(SURE / (1 - SURE))) & ~np.isin(ids[i:j], taught[pupil])
                    columns = ids[i:j][sure], copies[i:j][sure], np.full(sure.sum(), pupil), odds[sure]
                    yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], ["doc_id", "copy", "pupil", "odds"])

    scored = prepared(docs).withColumn("copy", F.xxhash64("text")).mapInArrow(run, "doc_id long, copy long, pupil long, odds double")

    def first(rows: DataFrame, *groups: str) -> DataFrame:
        order = Window.partitionBy("pupil", "quality", *groups).orderBy(F.desc(F.abs("odds")), "doc_id")
        return rows.withColumn("place", F.row_number().over(order)).where(F.col("place") <= TAUGHT_DOCS).drop("place")

    found = (
        scored.join(labels.select("doc_id"), "doc_id", "left_anti")
        .groupBy("pupil", "copy").agg(F.min_by("odds", "doc_id").alias("odds"), F.min("doc_id").alias("doc_id")).withColumn("quality", (F.col("odds") > 0).cast("int"))
        .withColumn("part", F.pmod("copy", F.lit(16)))
    )
    # Ranking within parts first leaves the last ranking a fixed number of rows.
    return first(first(found, "part")).select("doc_id", "pupil", "quality")


def _collect_views(docs: DataFrame) -> tuple[list[np.ndarray], np.ndarray]:
    """Both views and the labels of a bounded sample with source, lang, text, quality."""
    table = docs.select("source", "lang", "text", "quality", "doc_id").orderBy("doc_id", "quality").toArrow().combine_chunks()
    parts, labels = [], []
    for batch in table.to_batches():
        parts += [views for _, _, views in _views(batch)]
        labels.append(batch.column(3).to_numpy(zero_copy_only=False))
    if not parts:
        return [np.zeros((0, 1)), np.zeros((0, 1))], np.zeros(0)
    return [np.concatenate(x) for x in zip(*parts, strict=True)], np.concatenate(labels).astype(float)


def prepared(docs: DataFrame) -> DataFrame:
    """The columns that the views need, with null texts as empty ones."""
    return docs.select("doc_id", "source", "lang", F.coalesce("text", F.lit("")).alias("text"))


def train(docs: DataFrame, labels: DataFrame) -> tuple[list[Classifier], float]:
    """Learn from SAMPLE_DOCS rows of `labels` (doc_id, quality 0 or 1) and from the surest of all other rows of `docs`.

    Without labels of both kinds there are no classifiers. If every document has a label, the
    views learn from labels alone. A document with several labels counts once for each.
    """
    known = labels.where("quality is not null").select("doc_id", "quality")
    chosen = bounded_sample(known, "doc_id", SAMPLE_DOCS)
    labelled, y = _collect_views(prepared(docs).join(F.broadcast(chosen), "doc_id"))
    if len(set(y)) < 2:
        return [], 0.0

    def teach(models: list[Classifier], taught: list[np.ndarray]) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        # At most TAUGHT_DOCS rows for each view and quality.
        rows = surest(docs, known, models, taught).toPandas()
        lessons = docs.sparkSession.createDataFrame(
            [(int(i), n) for n, i in enumerate(rows["doc_id"])], "doc_id long, quality long")
        views, place = _collect_views(prepared(docs).join(F.broadcast(lessons), "doc_id"))
        rows = rows.iloc[place.astype(int)]
        own = [(rows["pupil"] == pupil).to_numpy() for pupil in (0, 1)]
        return [(rows["doc_id"].to_numpy()[mine], views[pupil][mine], rows["quality"].to_numpy(float)[mine]) for pupil, mine in enumerate(own)]

    return co_train(labelled, y, teach)


def score(docs: DataFrame, models: list[Classifier], prior: float) -> DataFrame:
    """doc_id, score (probability of good quality) and kept (score of KEPT_FROM or more).

    Without classifiers every document scores 1. Null texts count as empty.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = np.ones(batch.num_rows)
            if models:
                for i, j, views in _views(batch.select(["source", "lang", "text"])):
                    out[i:j] = _chance(sum(m.log_odds(x) for m, x in zip(models, views, strict=True)) - prior)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out), pa.array(out >= KEPT_FROM)], ["doc_id", "score", "kept"])

    return prepared(docs).mapInArrow(run, "doc_id long, score double, kept boolean")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality scores of all `documents`, learnt from `labels`."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return score(docs, *train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))
