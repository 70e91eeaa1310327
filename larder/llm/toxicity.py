"""Toxicity by a weighted finite-state grammar over clauses.

Two transducers are composed. The first one turns a text into a string of word
classes: insults and threats from a lexicon of stems, targets, negations, verbs
of reporting and clause ends. The second one reads that string and weighs what it
finds: an insult aimed at someone counts for more than a bare one, a negated or
reported one for less, and a threat, also a negated or reported one, needs a target.

The lexicon starts from a short list and learns further stems, in any language,
from labelled texts. Some words are harmless when mentioned once, but only toxic texts keep
using them: these suspects count as insults from a text's second one on. The scale that
turns weights into a probability is learnt too.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.texts import carried, extended, id_remainder, read_table, spell_schema, text_slices, training_texts

# English words that the grammar knows before it has seen any label.
INSULTS = "idiot moron stupid loser scum trash worthless pathetic disgusting clown imbecile bastard".split()
THREATS = "kill hurt destroy punch shoot stab beat strangle".split()
TARGETS = "you your yourself he she they him them these those".split()
NEGATIONS = "not no never isn aren wasn don didn nobody without".split()
REPORTS = "said says wrote called quoted claimed alleged according reported".split()

TOKEN = re.compile(r"[^\W\d_]+|[.!?;:\n]")
SHORTEST, LONGEST = 4, 10
# How many words a task keeps the class of; others are looked up again.
KNOWN_WORDS = 200_000
# Factors by which a clause weighs its insult or threat. The first pattern that fits is taken.
CLAUSES = {
    "negated": ("N[oY]{0,2}(?:I|To{0,2}Y)", 0.3),
    "reported": ("R[oY]{0,6}(?:I|To{0,2}Y)", 0.5),
    "threat": ("To{0,2}Y", 1.5),
    "aimed": ("Yo{0,3}I|Io{0,2}Y", 1.25),
    "bare": ("I", 1.0),
}
GRAMMAR = re.compile("|".join(f"(?P<{name}>{pattern})" for name, (pattern, _) in CLAUSES.items()))


@dataclass
class Lexicon:
    """Weights of insult and suspect stems, and the classes of words met before."""

    stems: dict[str, float] = field(default_factory=lambda: dict.fromkeys(INSULTS, 3.0))
    suspects: dict[str, float] = field(default_factory=dict)

    def __post_init__(self):
        self.known = {"\n": (".", 0.0), **{mark: (".", 0.0) for mark in ".!?;:"}}
        for symbol, words in (("T", THREATS), ("Y", TARGETS), ("N", NEGATIONS), ("R", REPORTS)):
            self.known.update(dict.fromkeys(words, (symbol, 3.0)))

    def classify(self, word: str) -> tuple[str, float]:
        found = self.known.get(word)
        if found is None:
            found = ("o", 0.0)
            for symbol, stems in (("S", self.suspects), ("I", self.stems)):
                weight = max((stems.get(word[:n], 0.0) for n in range(SHORTEST, min(len(word), LONGEST) + 1)), default=0.0)
                found = (symbol, weight) if weight else found
            if len(self.known) < KNOWN_WORDS:
                self.known[word] = found
        return found

    def clauses(self, text: str) -> Iterator[tuple[str, float]]:
        """The kind and weight of every clause of the grammar in ``text``."""
        tokens = [self.classify(word) for word in TOKEN.findall(text.lower())]
        symbols = "".join(symbol for symbol, _ in tokens).replace("S", "o", 1).replace("S", "I")
        if "I" in symbols or "T" in symbols:
            for match in GRAMMAR.finditer(symbols):
                yield match.lastgroup, CLAUSES[match.lastgroup][1] * max(w for _, w in tokens[match.start():match.end()])

    def weight(self, text: str) -> float:
        return sum(weight for _, weight in self.clauses(text))


@dataclass
class ToxicityModel:
    lexicon: Lexicon
    slope: float
    intercept: float

    def probability(self, text: str) -> float:
        return 1 / (1 + math.exp(-self.slope * math.log1p(self.lexicon.weight(text)) - self.intercept))


def _surprise(toxic: int, clean: int, share: float) -> float:
    """Nats by which a stem's texts speak against being drawn at random, if ``share`` of all texts are toxic."""
    n = toxic + clean
    return toxic * math.log(toxic / n / share) + (clean * math.log(clean / n / (1 - share)) if clean else 0.0)


def learn_stems(texts: DataFrame, least_surprise: float = 15.0) -> tuple[dict[str, float], dict[str, float]]:
    """Word beginnings that mark toxic texts, with the log of their odds over all texts' odds: those
    that mark a text by standing there, and those that do so only by coming again.

    Only those that chance would hardly bring about among a million beginnings count. The
    sample bounds how many there can be. Of beginnings that mark the same texts, the longest is kept."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Texts that hold a stem, and those that hold it again, by label.
        held = {(label, again): Counter() for label in (True, False) for again in (True, False)}
        for batch, values in text_slices(batches):
            for text, label in zip(values, batch.column(1).to_pylist()):
                times = Counter()
                for word, n in Counter(TOKEN.findall(text.decode("utf-8", "replace").lower())).items():
                    for size in range(SHORTEST, min(len(word), LONGEST) + 1):
                        times[word[:size]] += n
                held[bool(label), False].update(times.keys())
                held[bool(label), True].update([stem for stem, n in times.items() if n > 1])
        for again in (True, False):
            toxic, clean = held[True, again], held[False, again]
            stems = list(toxic.keys() | clean.keys())
            yield pa.RecordBatch.from_arrays(
                [pa.array(stems, pa.string()), pa.array([again] * len(stems), pa.bool_()), pa.array([toxic[s] for s in stems], pa.int64()),
                 pa.array([clean[s] for s in stems], pa.int64())], names=["stem", "again", "toxic", "clean"])

    totals = {r.label: r["count"] for r in texts.groupBy("label").count().collect()}
    odds = (totals.get(1.0, 0) + 1) / (totals.get(0.0, 0) + 1)
    rows = texts.mapInArrow(count, "stem string, again boolean, toxic long, clean long").groupBy("stem", "again").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).filter(
        (F.col("toxic") >= 4) & (F.col("toxic") > 2 * F.col("clean"))).collect()
    share = totals[1.0] / sum(totals.values())
    # The way in which a stem tells toxic texts best comes last.
    marks = {}
    for surprise, r in sorted(((_surprise(r.toxic, r.clean, share), r) for r in rows), key=lambda found: found[0]):
        if surprise > least_surprise:
            marks[r.stem] = r
    main_child = {}
    for stem in sorted(marks, key=lambda s: marks[s].toxic):
        main_child[stem[:-1]] = stem
    insults, suspects = {}, {}
    for stem in sorted(marks, key=len):
        if any(stem[:n] in marks for n in range(SHORTEST, len(stem))):
            continue
        while stem in main_child and marks[main_child[stem]].toxic >= 0.95 * marks[stem].toxic:
            stem = main_child[stem]
        found = marks[stem]
        (suspects if found.again else insults)[stem] = max(0.1, math.log((found.toxic + 0.5) / (found.clean + 0.5) / odds))
    return insults, suspects


def train_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", max_rows: int = 20_000) -> ToxicityModel:
    """Learn stems and scale from at most ``max_rows`` labelled texts.

    Without texts of both kinds, the built-in lexicon and a fixed scale are used."""
    texts = training_texts(docs, labels, label, max_rows).cache()
    try:
        if texts.select("label").distinct().count() < 2:
            return ToxicityModel(Lexicon(), 2.0, -3.0)
        insults, suspects = learn_stems(texts)
        lexicon = Lexicon({**dict.fromkeys(INSULTS, 3.0), **insults}, suspects)

        def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch, values in text_slices(batches):
                weights = np.log1p([lexicon.weight(t.decode("utf-8", "replace")) for t in values])
                yield pa.RecordBatch.from_arrays([pa.array(weights), batch.column(1)], names=["weight", "label"])

        rows = texts.mapInArrow(weigh, "weight double, label double").select(array_to_vector(F.array("weight")).alias("features"), "label")
        fitted = LogisticRegression(regParam=0.001, maxIter=50).fit(rows.cache())
        rows.unpersist()
        return ToxicityModel(lexicon, float(fitted.coefficients[0]), float(fitted.intercept))
    finally:
        texts.unpersist()


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """``(row, score)``: the probability that each text is toxic. Null and empty texts have no clause."""
    rows = carried(docs, text)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches):
            yield extended(batch, score=pa.array([shared.value.probability(t.decode("utf-8", "replace")) for t in texts], pa.float64()))

    return rows.mapInArrow(score, spell_schema(rows, "score double"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents, learnt from the labels of three quarters of them."""
    docs = read_table(spark, data_dir, "documents", "doc_id", "text")
    labels = read_table(spark, data_dir, "labels", "doc_id", "toxic").filter(id_remainder("doc_id", 4) != 2)
    scored = score_toxicity(docs, train_toxicity(docs, labels)).select("row.doc_id", "score")
    return scored.select("doc_id", (id_remainder("doc_id", 4) == 2).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))
