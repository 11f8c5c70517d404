"""Document quality from plain statistics of the text.

Random Fourier features turn the statistics into an approximation of a
Gaussian kernel.  Ridge regression on them needs only sums, so every task adds
up its own part of the normal equations and Spark adds the parts.  Isotonic
calibration on rows left out of the fit turns the result into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.common import join_counted, stored

#: Random features, width of the kernel over standardised statistics, ridge.
FEATURES = 256
KERNEL_WIDTH = 5.0
RIDGE = 1e-3
SEED = 11
#: Scores are calibrated in steps of this size.
STEP = 0.005
REJECT_BELOW = 0.3

STATISTICS = [
    "log_words", "log_lines", "word_length", "word_length_spread", "long_words", "short_words",
    "capitals", "digits", "stops", "commas", "marks", "bars", "non_ascii", "distinct_words",
    "distinct_lines", "top_word", "repeated_next", "capital_words", "marked_words", "distinct_pairs",
]


def statistics(text: str | None) -> list[float]:
    """The values named in ``STATISTICS``; all zero for a null or blank text."""
    words = (text or "").split()
    if not words:
        return [0.0] * len(STATISTICS)
    n = len(words)
    code = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)
    count = np.bincount(np.minimum(code, 256), minlength=257) / len(code)
    length = np.fromiter(map(len, words), np.float64, n)
    names, at = np.unique(np.fromiter(map(hash, words), np.int64, n), return_inverse=True)
    lines = text.split("\n")
    ends = [w[-1] for w in words]
    return [
        np.log(n), np.log(len(lines)), length.mean(), length.std(), (length > 12).mean(),
        (length < 4).mean(), count[65:91].sum() + count[192:223].sum(), count[48:58].sum(), count[46],
        count[44], count[33] + count[35:39].sum() + count[42], count[124], count[128:].sum(),
        len(names) / n, len(set(lines)) / len(lines), np.bincount(at).max() / n,
        (at[1:] == at[:-1]).sum() / n, sum(map(str.isupper, words)) / n,
        sum(map("!#$%&*|".__contains__, ends)) / n,
        len(np.unique(at[1:] * len(names) + at[:-1])) / n,
    ]


def _statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [statistics(t.as_py()) for t in batch.column(1)]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(rows, pa.list_(pa.float64()))], ["doc_id", "stats"])


def document_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``stats`` of every row, from its whole text."""
    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        _statistics, "doc_id bigint, stats array<double>")


@dataclass
class Model:
    """Scores statistics between 0 and 1."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    steps: np.ndarray
    levels: np.ndarray

    def features(self, stats: np.ndarray) -> np.ndarray:
        rng = np.random.default_rng(SEED)
        turn = rng.normal(0, 1 / KERNEL_WIDTH, (len(self.mean), FEATURES))
        shift = rng.uniform(0, 2 * np.pi, FEATURES)
        z = np.clip((stats - self.mean) / self.scale, -6, 6)
        waves = np.sqrt(2 / FEATURES) * np.cos(z @ turn + shift)
        return np.hstack([waves, np.ones((len(z), 1))])

    def raw(self, stats: np.ndarray) -> np.ndarray:
        return self.features(stats) @ self.weights

    def score(self, stats: np.ndarray) -> np.ndarray:
        """Calibrated levels, joined by straight lines so that scores that the
        calibration holds apart stay apart."""
        return np.interp(self.raw(stats), self.steps, self.levels)


def _stack(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()) if len(column) else np.empty((0, len(STATISTICS)))


def _equations(frames: Iterator[pd.DataFrame], model: Model) -> Iterator[pd.DataFrame]:
    """This task's part of X'X (upper half) and X'y, one value a row."""
    size = FEATURES + 1
    total = np.zeros((size, size + 1))
    for frame in frames:
        x = model.features(_stack(frame["stats"]))
        total += x.T @ np.hstack([x, frame[["label"]].to_numpy(np.float64)])
    i, j = np.triu_indices(size, 0, size + 1)
    yield pd.DataFrame({"i": i, "j": j, "value": total[i, j]})


def _scores(frames: Iterator[pd.DataFrame], model: Model, raw: bool) -> Iterator[pd.DataFrame]:
    for frame in frames:
        stats = _stack(frame.pop("stats"))
        yield frame.assign(score=model.raw(stats) if raw else model.score(stats))


def pool_violators(value: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """The nearest rising sequence: neighbours out of order take their mean."""
    pools: list[list[float]] = []
    for v, w in zip(value, weight, strict=True):
        pools.append([v, w, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            v2, w2, n2 = pools.pop()
            v1, w1, n1 = pools.pop()
            pools.append([(v1 * w1 + v2 * w2) / (w1 + w2), w1 + w2, n1 + n2])
    return np.repeat([p[0] for p in pools], [p[2] for p in pools])


def fit(labelled: DataFrame) -> Model:
    """Fit on ``stats``, ``label`` (0 or 1) and ``calibrate`` (boolean: the row
    is left out of the regression and used for calibration).

    Without labelled rows every score is one half.
    """
    size = len(STATISTICS)
    known = labelled.where("label is not null")
    learn, check = known.where("not calibrate"), known.where("calibrate")
    got = learn.agg(
        *[F.avg(F.col("stats")[i]) for i in range(size)],
        *[F.stddev_pop(F.col("stats")[i]) for i in range(size)], F.count("*")).first()
    if not got[-1]:
        zero = np.zeros(size)
        return Model(zero, zero + 1, np.zeros(FEATURES + 1), np.array([0.0]), np.array([0.5]))
    scale = np.array(got[size:-1])
    model = Model(np.array(got[:size]), np.where(scale > 1e-9, scale, 1.0),
                  np.zeros(FEATURES + 1), np.array([0.0, 1.0]), np.array([0.0, 1.0]))
    sums = np.zeros((FEATURES + 1, FEATURES + 2))
    parts = learn.select("stats", "label").mapInPandas(
        partial(_equations, model=model), "i int, j int, value double")
    found = parts.groupBy("i", "j").agg(F.sum("value").alias("value")).toPandas()
    sums[found["i"], found["j"]] = found["value"]
    square = np.triu(sums[:, :-1]) + np.triu(sums[:, :-1], 1).T
    ridge = RIDGE * got[-1] / FEATURES * np.eye(FEATURES + 1)
    model.weights = np.linalg.solve(square + ridge, sums[:, -1])
    seen = check.select("label", "stats").mapInPandas(
        partial(_scores, model=model, raw=True), "label int, score double")
    steps = seen.groupBy(F.floor(F.col("score") / STEP).alias("step")).agg(
        F.avg("label").alias("share"), F.count("*").alias("n")).orderBy("step").toPandas()
    if len(steps):
        model.steps = (steps["step"].to_numpy(np.float64) + 0.5) * STEP
        model.levels = pool_violators(steps["share"].to_numpy(), steps["n"].to_numpy())
    return model


def score(stats: DataFrame, model: Model) -> DataFrame:
    """``doc_id`` and ``score`` for every row of ``document_statistics``."""
    return stats.select("doc_id", "stats").mapInPandas(
        partial(_scores, model=model, raw=False), "doc_id bigint, score double")


def fold(doc_id) -> F.Column:
    """One of five parts of the documents, fixed by the id; part 0 is never
    learned from, and part 1 serves for calibration."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``held_out`` (its label was not used)
    and ``score``, the likelihood that it is of good quality.

    Null and empty texts are scored as documents without words; rows without a
    label only take a score; repeated rows each keep theirs.
    """
    stats = stored(document_statistics(docs), "text-statistics")
    marks = labels.select(F.col("doc_id").cast("bigint"), F.col("quality").cast("int").alias("label"))
    known = stats.join(marks, "doc_id").where(fold("doc_id") != 0)
    model = fit(stored(known.withColumn("calibrate", fold("doc_id") == 1), "labelled-statistics"))
    return score(stats, model).select(
        "doc_id", F.coalesce(fold("doc_id") == 0, F.lit(False)).alias("held_out"), "score")


def drop_poor(docs: DataFrame, labels: DataFrame, below: float = REJECT_BELOW) -> DataFrame:
    """The documents that score at least ``below``."""
    poor = stored(score_documents(docs, labels).where(F.col("score") < below).select("doc_id"), "poor")
    return join_counted(docs, poor, "doc_id", "left_anti", 16)
