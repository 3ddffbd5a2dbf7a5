"""Language-model scores of whole documents.

Words are counted over all training texts. The most frequent ones are the
vocabulary of a gated recurrent model (see ``recurrent_model``); every other
word is one unknown token there, whose probability is shared out by the words'
own smoothed counts, so each text gets a complete probability.

Each text is encoded once, as places in that vocabulary. The model is trained where
the encoded texts are, on every word and end of every training text: tasks start from
the same weights, and their results are averaged by the number of tokens. Every round
uses other texts.

Only a bounded head of the count table travels to the tasks. Rarer words are
looked up with a join, keyed by a 64-bit hash of the word.

Defined cases: a NULL text counts as empty and is scored as the end of text
alone. Rows are scored one by one, so repeated rows, repeated ids and NULL ids
stay. Without training texts every word is unseen.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erario.llm.common import text_pieces, written
from erario.llm.recurrent_model import VOCABULARY, RecurrentModel

HEAD = 250_000  # most frequent words sent to every task
SMOOTHING = 0.1
TRAINED_AT_ONCE = 2_000_000  # tokens that a task holds while it trains
SCORED_AT_ONCE = 3 << 20  # bytes of encoded texts, two a token; fewer would leave a long text alone on its lane
SUMMED_AT_ONCE = 512  # tasks whose weights are added in one go
ROUNDS = 2
BLOCK = 16_384  # weights per row when rounds are averaged
END = b""  # the end of a text, as a word
UNKNOWN = 0


def words_of(text: bytes | None) -> list[bytes]:
    """Lower-cased (A-Z) runs without white space, then the end."""
    words = (text or b"").lower().split()
    words.append(END)
    return words


def _texts(batch: pa.RecordBatch) -> list[bytes | None]:
    return batch.column("text").cast(pa.binary()).to_pylist()


def _key(word: bytes) -> int:
    return xxhash.xxh3_64_intdigest(word) - (1 << 63)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Partial counts, given out whenever a task holds many words."""
    counts: Counter = Counter()

    def taken() -> pa.RecordBatch:
        out = pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], names=["word", "n"])
        counts.clear()
        return out

    for batch in text_pieces(batches):
        for text in _texts(batch):
            counts.update(words_of(text))
        if len(counts) > 600_000:
            yield taken()
    yield taken()


class Head:
    """The most frequent words: their place, and the log of their smoothed counts."""

    def __init__(self, words: list[bytes], counts: np.ndarray):
        # Place 0 is the unknown token, so the head's first word has place 1.
        self.place = {w: i for i, w in enumerate(words, 1)}
        self.logs = np.concatenate([[0.0], np.log10(counts + SMOOTHING)])

    def places(self, words: list[bytes]) -> np.ndarray:
        """Places of the words, 0 for those outside the head."""
        return np.fromiter(map(self.place.get, words, repeat(0)), np.int32, len(words))


def _known(places: np.ndarray) -> np.ndarray:
    return np.where(places < VOCABULARY, places, UNKNOWN)


def _places(batch: pa.RecordBatch) -> list[np.ndarray]:
    return [np.frombuffer(p, np.int16) for p in batch.column("places").to_pylist()]


def _added(table: pa.Table) -> pa.Table:
    """The sum of a block's weights over several tasks, and of the tokens behind them."""
    total = np.sum([np.asarray(x.values) for x in table.column("total")], axis=0)
    return pa.table({"block": table.column("block")[:1], "n": [sum(table.column("n").to_pylist())], "total": pa.array([total], pa.list_(pa.float64()))})


def _trained(encoded: DataFrame, model: RecurrentModel, turn: int) -> RecurrentModel:
    """One round: train in every task and average the weights, first over groups of tasks."""
    shapes = {k: v.shape for k, v in model.weights.items()}
    sent = encoded.sparkSession.sparkContext.broadcast(model.weights)

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
        texts, size = [], 0
        for batch in batches:
            for text in _places(batch)[turn::ROUNDS]:
                texts.append(text)
                size += len(text)
                if size >= TRAINED_AT_ONCE:
                    yield texts
                    texts, size = [], 0
        if texts:
            yield texts

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = RecurrentModel({k: v.copy() for k, v in sent.value.items()})
        n = own.train(parts(batches))
        if not n:
            return
        flat = np.concatenate([own.weights[k].ravel() for k in shapes]).astype(np.float64) * n
        blocks = [flat[i:i + BLOCK] for i in range(0, len(flat), BLOCK)]
        group = TaskContext.get().partitionId() // SUMMED_AT_ONCE
        yield pa.RecordBatch.from_arrays(
            [pa.array([group] * len(blocks), pa.int32()), pa.array(range(len(blocks)), pa.int32()), pa.array([n] * len(blocks), pa.int64()),
             pa.array(blocks, pa.list_(pa.float64()))], names=["tasks", "block", "n", "total"])

    sums = encoded.where("not held_out").select("places").mapInArrow(run, "tasks int, block int, n long, total array<double>")
    for group in (["tasks", "block"], ["block"]):
        sums = sums.groupBy(*group).applyInArrow(_added, "block int, n long, total array<double>")
    rows = sums.orderBy("block").collect()
    if not rows:
        return model
    flat, at, weights = np.concatenate([np.array(r["total"]) / r["n"] for r in rows]).astype(np.float32), 0, {}
    for k, shape in shapes.items():
        size = int(np.prod(shape))
        weights[k], at = flat[at:at + size].reshape(shape), at + size
    return RecurrentModel(weights)


def score_documents(docs: DataFrame, held_out: Column) -> DataFrame:
    """``doc_id``, ``held_out``, ``n_tokens``, ``n_known``, ``train_tokens``,
    ``base_score`` (smoothed word counts) and ``score`` (recurrent model), both
    log10 probabilities of the whole text. Texts under ``held_out`` teach nothing."""
    context = docs.sparkSession.sparkContext
    training = docs.where(~held_out).select("text")
    counts = written(training.mapInArrow(_count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    edge = _head_edge(counts)
    top = counts.where(_level() >= edge).toPandas().sort_values(["n", "word"], ascending=[False, True])
    numbers = top["n"].to_numpy(np.float64)
    head = context.broadcast(Head([bytes(w) for w in top["word"]], numbers))
    in_model = numbers[: VOCABULARY - 1]
    rest = total - in_model.sum()
    model = RecurrentModel.start(np.concatenate([[rest + SMOOTHING], in_model]))
    # All words outside the model's vocabulary, and one place for those never seen.
    rest_mass = np.log10(rest + SMOOTHING * (distinct - len(in_model) + 1))
    mass = np.log10(total + SMOOTHING * (distinct + 1))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Texts as places in the vocabulary, with all that counts alone say about them."""
        logs = head.value.logs
        for batch in text_pieces(batches):
            encoded, base, score, known, rare = [], [], [], [], []
            for text in _texts(batch):
                words = words_of(text)
                places = head.value.places(words)
                found = logs[places]
                unknown = places >= VOCABULARY
                missing = np.flatnonzero(places == 0)
                encoded.append(_known(places).astype(np.int16).tobytes())
                base.append(found.sum() - len(words) * mass)
                score.append(found[unknown].sum() - (unknown.sum() + len(missing)) * rest_mass)
                known.append(len(words) - len(missing))
                rare.append([_key(words[i]) for i in missing.tolist()])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("held_out"), pa.array(encoded, pa.binary()), pa.array(known, pa.int64()),
                 pa.array(base, pa.float64()), pa.array(score, pa.float64()), pa.array(rare, pa.list_(pa.int64()))],
                names=["doc_id", "held_out", "places", "n_known", "base", "score", "rare"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    encoded = written(
        docs.select("doc_id", "text", held_out.alias("held_out"))
        .mapInArrow(encode, f"doc_id {kind}, held_out boolean, places binary, n_known long, base double, score double, rare array<long>")
        .withColumn("row", F.monotonically_increasing_id()), "encoded-texts")
    for turn in range(ROUNDS):
        model = _trained(encoded, model, turn)
    weights = context.broadcast(model.weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = RecurrentModel(weights.value)
        for batch in text_pieces(batches, SCORED_AT_ONCE):
            texts = _places(batch)
            likely = pa.array(own.score_texts(texts) / np.log(10))
            kept = batch.select(["row", "doc_id", "held_out", "n_known", "base", "rare"])
            yield kept.append_column("n_tokens", pa.array([len(t) for t in texts], pa.int64())).append_column("score", pc.add(batch.column("score"), likely))

    columns = f"row long, doc_id {kind}, held_out boolean, n_known long, base double, rare array<long>, n_tokens long, score double"
    scored = written(encoded.mapInArrow(run, columns), "scored-texts")
    return _with_rare_words(scored, counts.where(_level() < edge), total)


def _level() -> Column:
    """Counts on a logarithmic scale, about 1 % apart."""
    return F.floor(F.log2("n") * 64)


def _head_edge(counts: DataFrame) -> int:
    """The lowest level at which no more than ``HEAD`` words are as frequent."""
    edge, words = 1 << 30, 0
    for level, n in counts.groupBy(_level().alias("level")).count().orderBy(F.desc("level")).collect():
        words += n
        if words > HEAD:
            break
        edge = level
    return edge


def _keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays(
            [pa.array([_key(w) for w in batch.column("word").to_pylist()], pa.int64()), batch.column("n")], names=["key", "n"])


def _with_rare_words(scored: DataFrame, rare: DataFrame, total: int) -> DataFrame:
    """Add the smoothed counts of the words that the head lacks."""
    tail = rare.mapInArrow(_keyed, "key long, n long")
    seen = F.col("n").isNotNull()
    sums = (
        scored.select("row", F.explode("rare").alias("key")).join(tail, "key", "left").groupBy("row")
        .agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)).alias("logs"), F.sum(seen.cast("long")).alias("seen"))
    )
    logs = F.coalesce("logs", F.lit(0.0))
    return scored.drop("rare").join(sums, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("seen", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), (F.col("base") + logs).alias("base_score"), (F.col("score") + logs).alias("score"))
