"""Toxicity scores of whole texts from class-conditional Kneser-Ney models.

Every text gets the length-normalised difference between its log-likelihood
under the toxic and under the ordinary model (see ``expression_model``), and a
logistic curve turns it into a probability. Only words that the toxic model likes
better by more than ``NOISE`` count: ordinary words differ by chance, a long text
would add that up, and a single insult is not outweighed by polite words around it.

The classifier is fitted on a bounded sample: about ``sample_per_class``
labelled texts of each class, drawn by a hash of the id. Scoring covers every
row and whole texts, one pass without a shuffle.

Defined cases: a NULL text counts as empty; an empty text, or one without
words, has difference 0 and so the score of a text without any sign of
toxicity. Rows are scored one by one, so repeated rows or ids and NULL ids are
kept as they are. Labels that are NULL are ignored, and an id labelled twice
counts twice. Without labelled words of both classes every score is 0.
"""

from __future__ import annotations

import re
import uuid
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erario.llm.common import WordTable, kept_in_worker, text_pieces
from erario.llm.expression_model import ExpressionModel

WORDS = re.compile(r"\w+")
NOISE = 1.0
FLAG_FROM = 0.3


@dataclass
class ToxicityModel:
    expressions: ExpressionModel | None
    offset: float = -20.0
    slope: float = 0.0
    name: str = field(default_factory=lambda: uuid.uuid4().hex)

    def differences(self, texts: list[str], table: WordTable | None = None) -> np.ndarray:
        """Mean log-likelihood difference per word of each text."""
        if self.expressions is None:
            return np.zeros(len(texts))
        table = table or WordTable(lambda words: word_signs(self.expressions, words))
        words = [WORDS.findall(t.lower()) for t in texts]
        sign = table.of(words)
        return np.array([sum(map(sign, w)) / len(w) if w else 0.0 for w in words])

    def scores(self, differences: np.ndarray) -> np.ndarray:
        if self.expressions is None:
            return np.zeros(len(differences))
        return 1 / (1 + np.exp(-(self.offset + self.slope * _curve(differences))))


def word_signs(expressions: ExpressionModel, words: list[str]) -> list[float]:
    ratios = expressions.ratios(words)
    return np.where(np.abs(ratios) > NOISE, ratios - np.sign(ratios) * NOISE, 0.0).clip(min=0).tolist()


def _kept_table(model: ToxicityModel) -> WordTable:
    return kept_in_worker("word signs", model.name, lambda: WordTable(lambda words: word_signs(model.expressions, words)))


def _curve(difference: np.ndarray) -> np.ndarray:
    return np.log(difference + 0.02)


def _logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Offset and slope by Newton steps, with a little shrinkage of the slope."""
    features = np.stack([np.ones(len(x)), x], axis=1)
    beta = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(features @ beta, -30, 30)))
        gradient = features.T @ (weight * (y - p)) - np.array([0, 0.5]) * beta
        curvature = (features * (weight * p * (1 - p))[:, None]).T @ features + np.diag([1e-6, 0.5])
        step = np.linalg.solve(curvature, gradient)
        beta += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return float(beta[0]), float(beta[1])


def _expression_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per task: in how many texts each word occurs, by half of the sample and class."""
    counts: Counter = Counter()
    for batch in text_pieces(batches):
        for text, toxic, half in zip(*(batch.column(c).to_pylist() for c in ("text", "toxic", "half"))):
            counts.update((half, toxic, w) for w in set(WORDS.findall((text or "").lower())))
    keys = list(counts)
    yield pa.RecordBatch.from_arrays(
        [pa.array([k[0] for k in keys], pa.int32()), pa.array([k[1] for k in keys], pa.int32()),
         pa.array([k[2] for k in keys], pa.string()), pa.array([counts[k] for k in keys], pa.int64())],
        names=["half", "toxic", "word", "n"],
    )


def fit(docs: DataFrame, labels: DataFrame, usable: Column | None = None, sample_per_class: int = 3000) -> ToxicityModel:
    """Fit on about ``sample_per_class`` labelled texts of each class.

    ``docs`` holds doc_id and text, ``labels`` doc_id and toxic (0 or 1).
    ``usable`` is a condition on ``doc_id`` for rows that may be learned from.
    Half of the sample is scored by a model of the other half to place the
    logistic curve; the final expression model uses all of it. If one of the
    halves lacks words of a class, the final model scores the whole sample.
    """
    labels = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("toxic in (0, 1) and doc_id is not null")
    if usable is not None:
        labels = labels.where(usable)
    sizes = {r["toxic"]: r["n"] for r in labels.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    if len(sizes) < 2:
        return ToxicityModel(None)
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003))
    share = F.when(F.col("toxic") == 1, sample_per_class / sizes[1]).otherwise(sample_per_class / sizes[0])
    chosen = labels.where(place < share * 1_000_003).withColumn("half", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(2)).cast("int"))
    # About twice sample_per_class rows of three numbers: small whatever the corpus holds.
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic", "half")
    rows = (
        sample.mapInArrow(_expression_counts, "half int, toxic int, word string, n long")
        .groupBy("word").agg(*(
            F.sum(F.when((F.col("half") == h) & (F.col("toxic") == t), F.col("n")).otherwise(0)).alias(f"n{h}{t}")
            for h in (0, 1) for t in (0, 1)
        )).toArrow()
    )
    if not len(rows):
        return ToxicityModel(None)
    words = rows["word"].combine_chunks()
    n00, n01, n10, n11 = (rows[c].to_numpy() for c in ("n00", "n01", "n10", "n11"))
    if not (n00 + n10).any() or not (n01 + n11).any():
        return ToxicityModel(None)
    final = ToxicityModel(ExpressionModel.fit(words, n00 + n10, n01 + n11))
    first = n00 + n01 > 0
    if all(n.any() for n in (n00, n01, n10, n11)):
        trial, other = ToxicityModel(ExpressionModel.fit(words.filter(pa.array(first)), n00[first], n01[first])), sample.where("half = 1")
    else:  # too few labels for two halves that both know both classes
        trial, other = final, sample
    other = other.mapInArrow(_differences(trial, ["toxic"]), "toxic int, difference double").toArrow()
    toxic = other["toxic"].to_numpy()
    drawn = {t: max(1, int((toxic == t).sum())) for t in (0, 1)}
    weight = np.where(toxic == 1, sizes[1] / drawn[1], sizes[0] / drawn[0]) * len(toxic) / max(1, sizes[0] + sizes[1])
    final.offset, final.slope = _logistic(_curve(other["difference"].to_numpy()), toxic, weight)
    return final


def _differences(model: ToxicityModel, keep: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _kept_table(model)
        for batch in text_pieces(batches):
            found = model.differences([t or "" for t in batch.column("text").to_pylist()], table)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), pa.array(found)], names=[*keep, "difference"])
    return run


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, ``difference`` (per word, 0 or more), ``score`` from 0 to 1 and
    ``predicted`` (1 from ``FLAG_FROM`` on) of every row."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in _differences(own, ["doc_id"])(batches):
            scores = own.scores(batch.column("difference").to_numpy())
            yield batch.append_column("score", pa.array(scores)).append_column(
                "predicted", pa.array((scores >= FLAG_FROM).astype(np.int32)))

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, difference double, score double, predicted int")


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The rows of ``docs``, all columns, whose text is not flagged as toxic."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        table = _kept_table(own)
        for batch in text_pieces(batches):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            yield batch.filter(pa.array(own.scores(own.differences(texts, table)) < FLAG_FROM))

    return docs.mapInArrow(run, docs.schema)
