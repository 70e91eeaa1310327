"""Text quality by Bradley-Terry ranking.

A good and a bad text make a preference pair: the chance that the first one wins
is the logistic function of the difference of their scores. With a score that is
linear in a text's features, the weights are a logistic regression without
intercept on feature differences. Texts are then accepted from a quantile of the
training scores on: the share of bad texts among the labelled ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.texts import carried, extended, id_remainder, read_table, spell_schema, text_slices
from larder.session import materialize

FEATURES = ("log_words", "word_length", "symbols", "bars", "shouts", "capitals", "digits", "stutters",
            "repeated_triples", "repeated_lines", "links")
ACCEPTED = 0.3


def features(text: bytes) -> list[float]:
    """What the ranking knows of a text, mostly as shares of its words; all 0 without words."""
    words = text.split()
    n = len(words)
    if not n:
        return [0.0] * len(FEATURES)
    letters = len(text) - text.count(b" ")
    capitals = len(text) - len(text.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
    symbols = len(text) - len(text.translate(None, b"#*$%&<>{}[]~^=_\\"))
    digits = len(text) - len(text.translate(None, b"0123456789"))
    lines = [line for line in text.split(b"\n") if line.strip()]
    triples = max(1, n - 2)
    return [
        float(np.log1p(n)) / 5, letters / n / 10, min(1.0, symbols / n), min(1.0, text.count(b"|") / n),
        min(1.0, text.count(b"!") / n), capitals / letters, min(1.0, digits / letters),
        sum(map(bytes.__eq__, words, words[1:])) / n, 1 - len(set(zip(words, words[1:], words[2:]))) / triples if n > 2 else 0.0,
        1 - len(set(lines)) / len(lines), min(1.0, text.count(b"://") / n * 10),
    ]


@dataclass
class QualityModel:
    weights: np.ndarray
    threshold: float

    def scores(self, rows: list[list[float]]) -> np.ndarray:
        """From 0 to 1; the threshold is at ``ACCEPTED``."""
        margin = np.array(rows, np.float64).reshape(-1, len(self.weights)) @ self.weights - self.threshold
        return 1 / (1 + np.exp(-np.clip(margin, -500, 500)) * (1 - ACCEPTED) / ACCEPTED)


def numbered(rows: DataFrame, *order: str) -> DataFrame:
    """Stored ``rows`` with ``at``, their number from 0 in this order. They are sorted and counted by many tasks."""
    placed = materialize(rows.orderBy(*order).withColumn("place", F.monotonically_increasing_id()), "numbered-rows")
    part = F.shiftright("place", 33)
    # One small row per part of the sorted rows.
    sizes = {r.part: r["count"] for r in placed.groupBy(part.alias("part")).count().collect()}
    before = np.cumsum([0, *(sizes.get(k, 0) for k in range(max(sizes, default=0) + 1))]).tolist()
    starts = F.array(*[F.lit(n).cast("long") for n in before])
    return placed.withColumn("at", F.get(starts, part.cast("int")) + F.col("place").bitwiseAND((1 << 33) - 1)).drop("place")


def preference_pairs(rows: DataFrame, bad: int, good: int, partners: int = 4) -> DataFrame:
    """``(features, label)``: differences of pairs of a good and a bad row, in either order.

    Every row is in a pair, and every row of the rarer kind meets several of the other, in turn;
    ``bad`` and ``good`` are the numbers of rows of each kind."""
    places = numbered(rows.filter("label IN (0, 1)"), "label", "features")
    kinds = {kind: places.filter(F.col("label") == kind).select(
        (F.col("at") - kind * bad).alias(f"at{kind}"), F.col("features").alias(f"x{kind}")) for kind in (0, 1)}
    pairs = rows.sparkSession.range(partners * max(bad, good)).select(
        "id", (F.col("id") % good).alias("at1"), ((F.col("id") + F.floor(F.col("id") / good)) % bad).alias("at0"))
    sign = F.when(F.col("id") % 2 == 0, 1.0).otherwise(-1.0)
    return pairs.join(kinds[1], "at1").join(kinds[0], "at0").select(
        F.zip_with("x1", "x0", lambda a, b: (a - b) * sign).alias("features"), (sign > 0).cast("double").alias("label"))


def quantile(values: DataFrame, column: str, share: float, count: int) -> float:
    """The exact quantile of a stored column of ``count`` numbers, between its two nearest values."""
    place = share * (count - 1)
    near = numbered(values.select(column), column).filter(F.col("at").isin(int(place), int(place) + 1)).orderBy("at").collect()
    return float(np.quantile([r[column] for r in near], place - int(place) if len(near) > 1 else 0.0))


def train_quality(docs: DataFrame, labels: DataFrame, label: str = "quality") -> QualityModel:
    """Rank features by all labelled texts. Without texts of both kinds, all scores are equal."""
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, values in text_slices(batches):
            yield extended(batch, features=pa.array([features(t) for t in values], pa.list_(pa.float64())))

    # Texts are measured where they are read, so that no text is shuffled to meet its label.
    measured = texts.mapInArrow(measure, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, features array<double>")
    known = labels.select("doc_id", F.col(label).cast("double").alias("label")).dropna()
    rows = materialize(measured.join(known, "doc_id").select("label", "features"), "quality-features")
    kinds = {r.label: r["count"] for r in rows.groupBy("label").count().collect()}
    if not (kinds.get(0.0) and kinds.get(1.0)):
        return QualityModel(np.zeros(len(FEATURES)), 0.0)
    pairs = preference_pairs(rows, kinds[0.0], kinds[1.0]).select(array_to_vector("features").alias("features"), "label").cache()
    try:
        weights = LogisticRegression(fitIntercept=False, regParam=0.0005, maxIter=100).fit(pairs).coefficients.toArray()
    finally:
        pairs.unpersist()
    products = F.zip_with("features", F.array(*map(F.lit, weights.tolist())), lambda x, w: x * w)
    scores = rows.select(F.aggregate(products, F.lit(0.0), lambda a, b: a + b).alias("score"))
    total = sum(kinds.values())
    return QualityModel(weights, quantile(scores, "score", kinds[0.0] / total, total))


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """``(row, score)``: the rank score of each text, from 0 to 1. Null and empty texts have the same one."""
    rows = carried(docs, text)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches):
            yield extended(batch, score=pa.array(model.scores([features(t) for t in texts])))

    return rows.mapInArrow(score, spell_schema(rows, "score double"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of all documents, learnt from the labels of four fifths of them."""
    docs = read_table(spark, data_dir, "documents", "doc_id", "text")
    labels = read_table(spark, data_dir, "labels", "doc_id", "quality").filter(id_remainder("doc_id", 5) != 0)
    scored = score_quality(docs, train_quality(docs, labels)).select("row.doc_id", "score")
    return scored.select("doc_id", (id_remainder("doc_id", 5) == 0).alias("held_out"), "score",
                         (F.col("score") >= ACCEPTED).cast("int").alias("predicted"))
