"""Quality classifier: a kernel ridge model on document statistics.

Each text is reduced to a few statistics (lengths, shares of symbols, digits
and repeated words). Random Fourier features approximate a Gaussian kernel on
them. Every task adds up the normal equations of its labelled rows and Spark
sums these by matrix row, so only one matrix of fixed size reaches the driver.
Isotonic regression on rows that the fit did not see turns the ridge output
into the probability of good quality.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.llm.text_arrays import (
    SPACES, in_repeated_windows, line_spans, map_texts, per_text, repeats_earlier, span_hashes, word_spans)

SYMBOLS = np.isin(np.arange(256), list(b"#$%&*+/<=>@[\\]^_`{|}~"))
DIGITS = np.isin(np.arange(256), list(b"0123456789"))
CAPITALS = np.isin(np.arange(256), list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
STOPS = np.isin(np.arange(256), list(b".!?"))
FOLDS = 5


def fold(doc_id: str = "doc_id"):
    """The fold of a document, from the CRC-32 of its id as text; fold 0 is held out. No id: fold 0."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % FOLDS, F.lit(0))


def document_statistics(documents: DataFrame) -> DataFrame:
    """doc_id and ``statistics``, an array of doubles, for every text; all zero for a text without words."""

    def measure(data: np.ndarray, offsets: np.ndarray) -> list:
        starts, ends, word_offsets = word_spans(data, offsets)
        line_starts, line_ends, line_offsets = line_spans(data, offsets)
        words = span_hashes(data, starts, ends)
        n_words, n_lines = np.diff(word_offsets), np.diff(line_offsets)
        per_word, per_line = np.maximum(n_words, 1), np.maximum(n_lines, 1)
        letters = np.maximum(per_text(~SPACES[data], offsets), 1)
        columns = [
            np.log1p(n_words),
            np.log1p(per_text(ends - starts, word_offsets) / per_word),
            np.log1p(n_words / per_line),
            *(np.sqrt(per_text(kind[data], offsets) / letters) for kind in (SYMBOLS, DIGITS, CAPITALS, STOPS)),
            np.sqrt(per_text(repeats_earlier(words, word_offsets), word_offsets) / per_word),
            np.sqrt(per_text(in_repeated_windows(words, word_offsets), word_offsets) / per_word),
            np.sqrt(per_text(repeats_earlier(span_hashes(data, line_starts, line_ends), line_offsets),
                             line_offsets) / per_line)]
        table = np.column_stack(columns).astype(np.float64)
        return [pa.ListArray.from_arrays(np.arange(len(table) + 1, dtype=np.int32) * table.shape[1], table.ravel())]

    return map_texts(documents, "statistics array<double>", measure)


class KernelRidge:
    """Weights of a ridge model on random Fourier features, with its calibration curve."""

    def __init__(self, mean: np.ndarray, deviation: np.ndarray, features: int, seed: int):
        draw = np.random.default_rng(seed)
        self.mean, self.deviation = mean, np.where(deviation > 1e-9, deviation, 1.0)
        self.frequencies = draw.normal(size=(mean.size, features)) / np.sqrt(mean.size)
        self.phases = draw.uniform(0, 2 * np.pi, features)
        self.weights = np.zeros(features + 1)
        self.curve = (np.array([0.0, 1.0]), np.array([0.0, 1.0]))

    def features(self, statistics: np.ndarray) -> np.ndarray:
        angles = np.clip((statistics - self.mean) / self.deviation, -8, 8) @ self.frequencies + self.phases
        waves = np.cos(angles) * np.sqrt(2 / self.phases.size)
        return np.column_stack([waves, np.ones(len(waves))])

    def raw(self, statistics: np.ndarray) -> np.ndarray:
        return self.features(statistics) @ self.weights

    def score(self, statistics: np.ndarray) -> np.ndarray:
        """The calibrated probability; a hundredth of the raw output keeps the order on the curve's flat parts."""
        raw = self.raw(statistics)
        return 0.99 * np.interp(raw, *self.curve) + 0.01 * np.clip((raw + 1) / 3, 0, 1)


def _table(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def fit_quality(labelled: DataFrame, features: int = 256, ridge: float = 1e-3, seed: int = 7) -> KernelRidge | None:
    """Fit on rows (statistics, label, fold); the last fold only calibrates. None without labelled rows.

    Every row given is used. What reaches the driver is a matrix of ``features`` rows and a curve of at most
    2,001 points, whatever the number of rows.
    """
    if labelled.isEmpty():
        return None
    moments = labelled.agg(Summarizer.metrics("mean", "std")
                           .summary(array_to_vector("statistics")).alias("m")).first()["m"]
    model = KernelRidge(moments["mean"].toArray(), moments["std"].toArray(), features, seed)

    def equations(batches):
        total = np.zeros((features + 1, features + 2))
        for batch in batches:
            waves = model.features(_table(batch.column(0)))
            total += waves.T @ np.column_stack([waves, batch.column(1).to_numpy()])
        flat = pa.ListArray.from_arrays(np.arange(features + 2, dtype=np.int32) * (features + 2), total.ravel())
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(features + 1)), flat], names=["line", "sums"])

    fitting = labelled.where(F.col("fold") != FOLDS - 1).select("statistics", "label")
    sums = (fitting.mapInArrow(equations, "line bigint, sums array<double>").groupBy("line")
            .agg(vector_to_array(Summarizer.sum(array_to_vector("sums"))).alias("sums")).orderBy("line").collect())
    matrix = np.array([row["sums"] for row in sums])
    if not len(matrix) or matrix[-1, -2] == 0:
        return None
    penalty = ridge * matrix[-1, -2] * np.eye(features + 1)
    penalty[-1, -1] = 0
    model.weights = np.linalg.lstsq(matrix[:, :-1] + penalty, matrix[:, -1], rcond=None)[0]

    def outputs(batches):
        for batch in batches:
            raw = np.round(np.clip(model.raw(_table(batch.column(0))), -1, 2) * 1000 / 1.5) * 1.5 / 1000
            yield pa.RecordBatch.from_arrays([pa.array(raw), batch.column(1)], names=["features", "label"])

    points = (labelled.where(F.col("fold") == FOLDS - 1).select("statistics", "label")
              .mapInArrow(outputs, "features double, label double").groupBy("features")
              .agg(F.avg("label").alias("label"), F.count("*").cast("double").alias("weight")).coalesce(1))
    if not points.isEmpty():
        curve = IsotonicRegression(weightCol="weight").fit(points)
        model.curve = (curve.boundaries.toArray(), curve.predictions.toArray())
    return model


def score_quality(documents: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every row of ``documents`` (doc_id, text).

    ``labels`` has doc_id and quality, 0 or 1; several labels of a document are averaged and null ones left out.
    Rows of fold 0 are held out: their labels are never read. Null and empty texts are scored like any other.
    Without usable labels every score is 0.5. Repeated rows are scored each; further columns are ignored.
    """
    statistics = document_statistics(documents).checkpoint()
    known = (labels.where(F.col("quality").isNotNull() & (fold() != 0)).groupBy("doc_id")
             .agg(F.avg(F.col("quality").cast("double")).alias("label")))
    model = fit_quality(statistics.join(known, "doc_id").select("statistics", "label", fold().alias("fold")))

    def score(batches):
        for batch in batches:
            table = _table(batch.column(1)) if len(batch) else np.zeros((0, 1))
            scores = model.score(table) if model and len(table) else np.full(len(table), 0.5)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], names=["doc_id", "score"])

    scored = statistics.mapInArrow(score, f"doc_id {dict(statistics.dtypes)['doc_id']}, score double")
    return scored.select("doc_id", (fold() == 0).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))
