"""How far sources diverge from each other and from their language.

1. Every language keeps the terms that occur in at least ``MIN_DOCUMENTS`` of its texts.
2. The kept terms are sorted into ranges, and each range becomes a minimal acyclic
   transducer (see ``transducer``) that maps a term to its lexicographic ordinal.
3. All texts run through the transducers again, which counts the kept terms per source
   by ordinal. Ordinals also break ties, so term texts are only looked up for the report.
4. Smoothed shares of each source are compared with those of every other source over
   all kept terms, and with those of the language term by term.

Shares are whole billionths and all arithmetic is exact.

Tasks count distinct words before anything is shuffled, so a source with a third of all
texts is no larger than others. Transducers are sent to tasks in groups of bounded size;
a vocabulary beyond that bound takes one more pass over the texts for each group.

Defined cases: a NULL text, language or source counts as empty text. Sources without
terms are compared like others; a language without kept terms gives its pairs the value
0. Repeated rows count each time. An empty table gives an empty report.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from erario.llm.common import text_pieces, written
from erario.llm.transducer import Transducer

MIN_DOCUMENTS = 3
TOP_TERMS = 200
UNIT = 1_000_000_000
RANGE_TERMS = 500_000  # kept terms of a transducer: about 15 MB
RANGES_AT_ONCE = 16  # transducers that a task holds
WORDS_HELD = 500_000  # distinct words that a task counts before it passes them on
TERMS_COMPARED = 4_000_000  # counts (sources x terms) of a group that compares sources

# Letters: A-Z in lower case, a-z, and every byte of characters outside ASCII. All else separates.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def terms_of(text: bytes) -> list[bytes]:
    return text.translate(_LETTERS).split()


def _counted(group: tuple[str, ...], of_text: Callable[[list[bytes]], Iterable[bytes]], finish: Callable[[dict[tuple, Counter]], Iterator[pa.RecordBatch]]):
    """Counts terms by the columns ``group`` and passes them on whenever a task holds many."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple, Counter] = defaultdict(Counter)
        for batch in text_pieces(batches):
            for text, *key in zip(batch.column("text").cast(pa.binary()).to_pylist(), *(batch.column(c).to_pylist() for c in group)):
                held[tuple(key)].update(of_text(terms_of(text)))
            if sum(map(len, held.values())) > WORDS_HELD:
                yield from finish(held)
                held.clear()
        yield from finish(held)

    return run


def _entry(lang: str) -> bytes:
    """Terms of a language stand together in the vocabulary; no term holds a zero byte."""
    return lang.encode() + b"\0"


def _vocabulary(texts: DataFrame) -> DataFrame:
    """``lang``, ``entry`` (language, zero byte, term) and ``ordinal`` of the kept terms, in order of entries."""

    def finish(held: dict[tuple, Counter]) -> Iterator[pa.RecordBatch]:
        for (lang,), counts in held.items():
            start = _entry(lang)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(counts), pa.string()), pa.array([start + t for t in counts], pa.binary()), pa.array(list(counts.values()), pa.int64())],
                names=["lang", "entry", "n"])

    documents = texts.select("lang", "text").mapInArrow(_counted(("lang",), set, finish), "lang string, entry binary, n long")
    kept = written(documents.groupBy("lang", "entry").agg(F.sum("n").alias("n")).where(F.col("n") >= MIN_DOCUMENTS).select("lang", "entry"), "kept-terms")
    ordered = kept.repartitionByRange(kept.count() // RANGE_TERMS + 1, "entry").sortWithinPartitions("entry")
    placed = written(ordered.withColumn("place", F.monotonically_increasing_id()), "sorted-terms")
    # A place is the partition (33 bits up) and the row in it; ordinals count on from the partitions before.
    sizes = {r["part"]: r["n"] for r in placed.groupBy(F.shiftright("place", 33).alias("part")).agg(F.count(F.lit(1)).alias("n")).collect()}
    before = np.cumsum([0, *(sizes.get(p, 0) for p in range(max(sizes, default=0)))]).tolist()
    base = F.get(F.lit(before).cast("array<bigint>"), F.shiftright("place", 33).cast("int"))
    return placed.select("lang", "entry", (base + F.col("place").bitwiseAND((1 << 33) - 1)).alias("ordinal"))


_TRANSDUCER = {"keys": np.int64, "targets": np.int32, "skips": np.int64, "final": np.bool_}


def _transducers(vocabulary: DataFrame) -> DataFrame:
    """A transducer for every ``RANGE_TERMS`` ordinals, with the first entry it holds."""
    schema = pa.schema([("base", pa.int64()), ("first", pa.binary()), ("root", pa.int64()), *((c, pa.binary()) for c in _TRANSDUCER)])

    def build(table: pa.Table) -> pa.Table:
        table = table.sort_by("ordinal")
        made = Transducer.build(e.as_py() for e in table["entry"])
        return pa.Table.from_pylist([{
            "base": table["ordinal"][0].as_py(), "first": table["entry"][0].as_py(), "root": made.root,
            **{c: getattr(made, c).tobytes() for c in _TRANSDUCER}}], schema)

    ranges = vocabulary.select("entry", "ordinal").groupBy(F.floor(F.col("ordinal") / RANGE_TERMS).alias("range"))
    columns = ", ".join(f"{c} binary" for c in _TRANSDUCER)
    return written(ranges.applyInArrow(build, f"base long, first binary, root long, {columns}"), "transducers")


def _ordinals(sent: list[tuple[int, bytes, Transducer]], entries: list[bytes]) -> np.ndarray:
    """Ordinals of the entries, -1 for those that no transducer sent holds."""
    firsts = [first for _, first, _ in sent]
    owner = np.fromiter((bisect_right(firsts, e) - 1 for e in entries), np.int64, len(entries))
    out = np.full(len(entries), -1, np.int64)
    for i, (base, _, transducer) in enumerate(sent):
        own = np.flatnonzero(owner == i)
        places = transducer.places([entries[j] for j in own.tolist()])
        out[own] = np.where(places >= 0, places + base, -1)
    return out


def _recounted(texts: DataFrame, transducers: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``ordinal`` and ``n``: occurrences of the kept terms in the sources that hold them."""
    context = texts.sparkSession.sparkContext
    bases = sorted(r["base"] for r in transducers.select("base").collect())
    out = texts.sparkSession.createDataFrame([], "lang string, source string, ordinal long, n long")
    for i in range(0, len(bases), RANGES_AT_ONCE):
        now = bases[i:i + RANGES_AT_ONCE]
        rows = transducers.where(F.col("base").between(now[0], now[-1])).orderBy("base").collect()
        sent = context.broadcast([
            (r["base"], bytes(r["first"]), Transducer(*(np.frombuffer(r[c], kind) for c, kind in _TRANSDUCER.items()), r["root"])) for r in rows])

        def finish(held: dict[tuple, Counter], sent=sent) -> Iterator[pa.RecordBatch]:
            for lang in {lang for lang, _ in held}:
                own = {source: counts for (of, source), counts in held.items() if of == lang}
                terms, start = list(set().union(*own.values())), _entry(lang)
                ordinal = dict(zip(terms, _ordinals(sent.value, [start + t for t in terms]).tolist()))
                for source, counts in own.items():
                    ordinals = np.fromiter(map(ordinal.__getitem__, counts), np.int64, len(counts))
                    n = np.fromiter(counts.values(), np.int64, len(counts))[ordinals >= 0]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(n), pa.string()), pa.array([source] * len(n), pa.string()), pa.array(ordinals[ordinals >= 0]), pa.array(n)],
                        names=["lang", "source", "ordinal", "n"])

        found = texts.mapInArrow(_counted(("lang", "source"), lambda terms: terms, finish), "lang string, source string, ordinal long, n long")
        out = out.unionByName(written(found.groupBy("lang", "source", "ordinal").agg(F.sum("n").alias("n")), "source-terms"))
    return out


def shares(n: np.ndarray, total: np.ndarray) -> np.ndarray:
    """1 + floor(UNIT * n / total), divided in two steps so that no product leaves 64 bits."""
    step = 100_000
    whole, left = np.divmod(n * step, total)
    return 1 + whole * (UNIT // step) + left * (UNIT // step) // total


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def _compare(key: tuple, counts: pa.Table, sources: pa.Table) -> pa.Table:
    """Some terms of a language in all its sources: the divergence of every two sources
    summed over these terms, and the terms that stand out most in each source."""
    sources = sources.sort_by("source")
    names = sources["source"].to_pylist()
    terms, total = sources["terms"][0].as_py(), sources["total"].to_numpy()
    begin, end = sources["begin"][0].as_py(), sources["end"][0].as_py()
    n = np.zeros((len(names), end - begin), np.int64)
    row = {name: i for i, name in enumerate(names)}
    n[[row[s] for s in counts["source"].to_pylist()], counts["ordinal"].to_numpy() - begin] = counts["n"].to_numpy()
    out: list[tuple[str, str | None, int | None, int]] = []
    if terms:
        p = shares(n + 1, total[:, None] + terms)
        q = shares(n.sum(axis=0) + 1, total.sum() + terms)
    for i, name in enumerate(names):
        sums = divergence(p[i], p).sum(axis=1).tolist() if terms else [0] * len(names)
        out += [(name, other, None, value) for other, value in zip(names, sums) if other != name]
        if terms:
            own = np.flatnonzero((n[i] > 0) & (p[i] > q))
            values = divergence(p[i, own], q[own])
            top = np.argsort(-values, kind="stable")[:TOP_TERMS]
            out += [(name, None, begin + j, value) for j, value in zip(own[top].tolist(), values[top].tolist())]
    columns = list(zip(*out)) or [[], [], [], []]
    kinds = (pa.string(), pa.string(), pa.int64(), pa.int64())
    return pa.table([pa.array([key[0].as_py()] * len(out), pa.string()), *map(pa.array, columns, kinds)], names=["lang", "source", "other", "ordinal", "value"])


def source_divergence(docs: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` (from 1, greatest value first).

    Part ``pair`` gives how far each other source of the language is from the source,
    part ``term`` the ``TOP_TERMS`` terms that the source uses more than its language does."""
    texts = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    vocabulary = written(_vocabulary(texts), "vocabulary")
    counts = _recounted(texts, _transducers(vocabulary))

    groups = texts.groupBy("lang", "source").agg(F.lit(0).cast("long").alias("n")).unionByName(counts.select("lang", "source", "n"))
    groups = written(groups.groupBy("lang", "source").agg(F.sum("n").alias("total")), "source-totals")
    kept = vocabulary.groupBy("lang").agg(F.min("ordinal").alias("first"), F.count(F.lit(1)).alias("terms"))
    size = F.greatest(F.lit(1), F.floor(F.lit(TERMS_COMPARED) / F.count(F.lit(1))))
    langs = written(
        groups.groupBy("lang").agg(size.alias("size")).join(kept, "lang", "left")
        .select("lang", "size", F.coalesce("first", F.lit(0)).alias("first"), F.coalesce("terms", F.lit(0)).alias("terms")), "languages")

    block = F.explode(F.sequence(F.lit(0).cast("long"), F.floor(F.greatest(F.col("terms") - 1, F.lit(0)) / F.col("size")))).alias("block")
    begin = F.col("first") + F.col("block") * F.col("size")
    sources = groups.join(langs, "lang").select("*", block).select(
        "lang", "block", "source", "total", "terms", begin.alias("begin"), F.least(begin + F.col("size"), F.col("first") + F.col("terms")).alias("end"))
    placed = counts.join(langs, "lang").select("lang", F.floor((F.col("ordinal") - F.col("first")) / F.col("size")).alias("block"), "source", "ordinal", "n")
    compared = written(
        placed.groupBy("lang", "block").cogroup(sources.groupBy("lang", "block"))
        .applyInArrow(_compare, "lang string, source string, other string, ordinal long, value long"), "compared-sources")

    pairs = compared.where("other is not null").groupBy("lang", "source", F.col("other").alias("item")).agg(F.sum("value").alias("value"))
    pairs = _ranked(pairs, "item").select("lang", "source", F.lit("pair").alias("part"), "item", "value", "rank")
    top = _ranked(compared.where("ordinal is not null"), "ordinal").where(F.col("rank") <= TOP_TERMS)
    term = F.expr("cast(substring(entry, octet_length(encode(lang, 'utf-8')) + 2) as string)")
    terms = top.join(vocabulary.select("ordinal", term.alias("item")), "ordinal").select("lang", "source", F.lit("term").alias("part"), "item", "value", "rank")
    return pairs.unionByName(terms)


def _ranked(rows: DataFrame, item: str) -> DataFrame:
    return rows.withColumn("rank", F.row_number().over(W.partitionBy("lang", "source").orderBy(F.desc("value"), item)))
