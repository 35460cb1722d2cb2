"""Toxicity by weak supervision.

Many weak voters, each a word, a word stem or a pattern that toxic texts contain more often,
vote on a sample of texts.  A generative model estimates how accurate each voter is and which
voters repeat each other, and turns the votes into probable labels; a linear classifier
trained on those scores whole texts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.pieces import slices, texts_of
from quarry.session import ship_package
from quarry.sources.tables import read_table

# The sample that voters and classifier are fitted on.
SAMPLE_ROWS = 6_000

MAX_VOTERS = 400
MIN_VOTES = 4  # toxic texts that a voter must have voted for
MIN_PRECISION = 0.9
STEMS = (4, 5, 6)
MARKS = "\"'“”«»„()[]{}<>.,;:!?¿¡*_-…#%$&|"
THRESHOLD = 0.3

# Shapes of words that may vote: masked letters, stretched letters, repeated exclamation marks.
PATTERNS = {"<masked>": re.compile(r"\w[*#@$]+\w"), "<stretched>": re.compile(r"([^\W\d])\1\1"), "<exclaimed>": re.compile("!!")}


def traits(text: str) -> set[str]:
    """Words of a text in lower case, their stems (written with a final ``*``) and patterns found."""
    words = {w.strip(MARKS) for w in set(text.lower().split())} - {""}
    shapes = {name for name, pattern in PATTERNS.items() if pattern.search(text.lower())}
    return words.union(shapes, *({w[:n] + "*" for w in words if len(w) > n} for n in STEMS))


@dataclass
class ToxicityModel:
    """Weights of a linear classifier over voters."""

    weights: dict[str, float]
    bias: float

    def score(self, text: str) -> float:
        z, get = self.bias, self.weights.get
        hits = {name for name in PATTERNS if name in self.weights and PATTERNS[name].search(text.lower())}
        for word in set(text.lower().split()):
            word = word.strip(MARKS)
            for trait in (word, *(word[:n] + "*" for n in STEMS if len(word) > n)):
                if trait in self.weights:
                    hits.add(trait)
        z += sum(map(get, sorted(hits)))
        return float(1 / (1 + np.exp(-z)))


def choose_voters(found: list[set[str]], toxic: np.ndarray) -> list[str]:
    """Words and stems that mostly occur in toxic texts, the most telling first.

    A word is left out if one voter before it fires on nearly all of the same texts, as a
    stem does for its words.
    """
    seen = Counter(t for traits_of in found for t in traits_of)
    bad: dict[str, set[int]] = {}
    for i in np.flatnonzero(toxic).tolist():
        for t in found[i]:
            bad.setdefault(t, set()).add(i)
    good = [t for t, at in bad.items() if len(at) >= MIN_VOTES and len(at) / seen[t] >= MIN_PRECISION]
    good.sort(key=lambda t: (seen[t] - 2 * len(bad[t]), len(t), t))
    chosen: list[str] = []
    for t in good:
        if not any(len(bad[t] & bad[u]) >= 0.9 * len(bad[t]) for u in chosen):
            chosen.append(t)
            if len(chosen) == MAX_VOTERS:
                break
    return chosen


def label_model(votes: np.ndarray, prior: float, accuracy: np.ndarray, rounds: int = 20) -> np.ndarray:
    """Probability that each text is toxic, from its votes alone.

    Expectation maximisation over how often each voter fires on either kind of text,
    starting from ``accuracy``.  A voter that stays silent says nothing, as most words belong
    to one language; texts without any vote have a rate of their own.  Voters that fire
    together beyond what the label explains share their weight, so a word and its stems
    count about once.
    """
    silent = votes.sum(1) == 0
    on_toxic = np.clip(votes.mean(0) * accuracy / prior, 1e-4, 0.99)
    on_clean = np.clip(votes.mean(0) * (1 - accuracy) / (1 - prior), 1e-5, 0.99)
    share, missed = np.ones(votes.shape[1]), prior / 10
    for _ in range(rounds):
        base = np.where(silent, missed, prior)
        z = np.log(base / (1 - base)) + votes @ (np.log(on_toxic / on_clean) * share)
        p = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
        on_toxic = np.clip(p @ votes / max(p.sum(), 1), 1e-4, 0.99)
        on_clean = np.clip((1 - p) @ votes / max((1 - p).sum(), 1), 1e-5, 0.99)
        missed = float(np.clip(p[silent].mean(), 1e-3, prior)) if silent.any() else missed
        rest = votes - np.outer(p, on_toxic) - np.outer(1 - p, on_clean)
        spread = np.sqrt((rest**2).sum(0)) + 1e-9
        together = np.clip(rest.T @ rest / np.outer(spread, spread), 0, 1)
        share = 1 / np.maximum((together**2).sum(0), 1)
    return p


def train_linear(votes: np.ndarray, labels: np.ndarray, penalty: float = 0.05, rounds: int = 25) -> np.ndarray:
    """Logistic regression on probable labels by Newton steps; the last weight is the bias."""
    x = np.hstack([votes, np.ones((len(votes), 1))])
    ridge = np.full(x.shape[1], penalty)
    ridge[-1] = 1e-3
    w = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - labels) + ridge * w
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge), slope)
        w -= np.clip(step, -2, 2)
    return w


def fit_toxicity(texts: list[str], toxic: list[int]) -> ToxicityModel:
    """Fit voters, label model and classifier.  Without toxic examples every text scores near 0."""
    found, labels = [traits(t) for t in texts], np.array(toxic, float)
    voters = choose_voters(found, labels)
    if not voters:
        return ToxicityModel({}, -5.0)
    votes = np.array([[v in f for v in voters] for f in found], float)
    accuracy = (labels @ votes + 0.5) / (votes.sum(0) + 1)
    probable = label_model(votes, float(np.clip(labels.mean(), 0.001, 0.999)), accuracy)
    *weights, bias = train_linear(votes, probable).tolist()
    return ToxicityModel(dict(zip(voters, weights)), bias)


def learn_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id") -> ToxicityModel:
    """Fit on at most SAMPLE_ROWS labelled documents, chosen by a hash of their id.

    Only the different words of each whole text are gathered.
    """
    chosen = (
        labels.select(F.col(id_col).alias("id"), F.col("toxic").cast("int").alias("toxic"))
        .where("id is not null and toxic is not null")
        .orderBy(F.xxhash64("id"), "id")
        .limit(SAMPLE_ROWS)
    )
    texts = docs.select(F.col(id_col).alias("id"), "text").join(F.broadcast(chosen), "id")
    words = F.array_join(F.array_distinct(F.split(F.lower("text"), r"\s+")), " ")
    rows = texts.select("id", "toxic", words.alias("text")).orderBy("id", "text").limit(SAMPLE_ROWS).collect()
    return fit_toxicity([r["text"] or "" for r in rows], [r["toxic"] for r in rows])


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``score`` and ``predicted`` of every row; NULL counts as an empty text.

    Texts are read whole, repeated rows are scored alike, and other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            scores = pa.array([shared.value.score(t) for t in texts_of(batch)], pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column(0), scores], names=["id", "score"])

    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    scored = rows.mapInArrow(score, f"id {kind}, score double").withColumnRenamed("id", id_col)
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a quarter of the labels is held out from learning."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = learn_toxicity(docs, labels.where(~held_out))
    return score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")
