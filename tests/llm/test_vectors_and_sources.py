"""Vector search, vector codes and the source audit against plain versions on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from erario.llm import nearest, source_audit, vector_codes
from erario.llm.transducer import Transducer

VECTORS = "vec_id long, embedding array<float>, label int, ids string, vector string"  # extra columns clash with working names
INF, NAN = float("inf"), float("nan")


def _vectors(spark, rows):
    return spark.createDataFrame([(i, v, label, "x", "y") for i, v, label in rows], VECTORS).repartition(3)


def _rows(rng, n, size=8):
    """Drawn vectors with equal ones, a dense cluster and unusable ones among them."""
    draw = lambda spread: [rng.gauss(0, spread) for _ in range(size)]
    centre = draw(0.3)
    rows = [(i, draw(0.1) if i % 3 else [c + rng.gauss(0, 0.001) for c in centre], i % 4 or None) for i in range(n)]
    rows += [(n + i, rows[1][1], 1) for i in range(9)]
    return rows + [(n + 10, None, 1), (n + 11, [NAN] + draw(1)[1:], 2), (n + 12, [None] + draw(1)[1:], None), (n + 13, [INF] + draw(1)[1:], 3)]


def _whole(rows, scale):
    return {i: [math.floor(scale * float(np.float32(x))) for x in v] for i, v, _ in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)}


@pytest.mark.parametrize("n", [3, 400])
def test_nearest_vectors_match_brute_force(spark, monkeypatch, n):
    monkeypatch.setattr(nearest, "QUERIES_AT_ONCE", 30 + nearest.BLOCK)  # several groups of queries
    monkeypatch.setattr(nearest, "READ", 50)
    rows = _rows(random.Random(n), n)
    known = _whole(rows, 256)
    expected = []
    for q in known:
        if q % 5 == 0:
            scores = sorted((-sum(a * b for a, b in zip(known[q], v)), i) for i, v in known.items() if i != q)[:5]
            expected += [(q, rank, i, -score) for rank, (score, i) in enumerate(scores, 1)]
    from pyspark.sql import functions as F

    got = nearest.nearest(_vectors(spark, rows), F.col("vec_id") % 5 == 0).collect()
    assert sorted(map(tuple, got)) == sorted(expected)


def test_cells_spare_most_exact_vectors():
    draw = np.random.default_rng(3)
    exact = draw.normal(0, 4000, (4000, 16)).astype(np.int32)
    low, ids = exact.min(axis=0).astype(np.int64), np.arange(4000)
    step = (exact.max(axis=0) - low) // nearest.CELLS + 1
    best = nearest.Best(20, 5)
    read = nearest.search_block(best, exact[:20], ids[:20], ids, low, step, ((exact - low) // step).astype(np.uint8), exact)
    assert read < 20 * 4000 / 50
    scores = exact[:20].astype(np.int64) @ exact.T.astype(np.int64)
    scores[np.arange(20), np.arange(20)] = -(10**15)
    assert (best.scores == -np.sort(-scores, axis=1)[:, :5]).all()


def test_searching_and_coding_empty_tables(spark):
    from pyspark.sql import functions as F

    empty = _vectors(spark, []), _vectors(spark, [(1, None, 1), (2, [], None)])
    assert nearest.nearest(empty[0], F.lit(True)).count() == 0
    assert [r["vec_id"] for r in nearest.nearest(empty[1], F.lit(True)).collect()] == []
    assert vector_codes.compress_vectors(empty[0])[0].count() == 0
    assert [(r["vec_id"], r["error"]) for r in vector_codes.compress_vectors(empty[1])[0].collect()] == [(2, 0)]


def _plain_codes(known, parts, entries, rounds):
    size = len(next(iter(known.values()))) // parts
    cut = {i: [tuple(v[p * size:(p + 1) * size]) for p in range(parts)] for i, v in known.items()}
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(parts)]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    place = lambda p, v: min((distance(v, e), j) for j, e in enumerate(books[p]))
    for _ in range(rounds):
        for p in range(parts):
            near = defaultdict(list)
            for v in cut.values():
                near[place(p, v[p])[1]].append(v[p])
            books[p] = [tuple(sum(c) // len(near[j]) for c in zip(*near[j])) if j in near else e for j, e in enumerate(books[p])]
    return {i: ("".join(f"{place(p, v[p])[1]:02x}" for p in range(parts)), sum(place(p, v[p])[0] for p in range(parts))) for i, v in cut.items()}, books


@pytest.mark.parametrize("n, entries", [(300, 12), (5, 256)])
def test_vector_codes_match_plain_quantisation(spark, n, entries):
    rows = _rows(random.Random(n), n)
    expected, books = _plain_codes(_whole(rows, 1024), 4, entries, 4)
    codes, found = vector_codes.compress_vectors(_vectors(spark, rows), entries=entries)
    got = vector_codes.with_label_errors(codes).collect()
    assert {r["vec_id"]: (r["code"], r["error"]) for r in got} == expected and len(got) == len(expected)
    label = {i: label for i, _, label in rows}
    for r in got:
        assert r["label_error"] == sum(error for i, (_, error) in expected.items() if label[i] == label[r["vec_id"]])
    assert vector_codes.codebook_digest(found) == hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()


def test_sparse_values_use_sorted_dictionaries():
    values = np.array([5, -(10**8), 10**8, 5])
    listed, places = vector_codes.dictionary(values)
    assert listed.tolist() == [-(10**8), 5, 10**8] and places.tolist() == [1, 0, 2, 1]


def test_transducer_gives_lexicographic_places():
    rng = random.Random(4)
    words = sorted({bytes(rng.choice(b"ab\xc3\xff\x00") for _ in range(rng.randrange(9))) for _ in range(900)} | {b"a" * 3000})
    made = Transducer.build(words)
    assert made.places(words).tolist() == list(range(len(words)))
    assert (made.places([b"b" * 40, b"zz", b"a" * 2999, b"a" * 3001]) == -1).all()
    assert Transducer.build([]).places([b"", b"a"]).tolist() == [-1, -1]
    assert Transducer.build([b""]).places([b"", b"a"]).tolist() == [0, -1]
    endings = Transducer.build(sorted(a + b"ation" for a in (b"cre", b"st", b"n")))
    assert len(endings.final) < 12  # the common ending is stored once


def _plain_audit(rows):
    """The report by its definition, with Python's whole numbers."""
    terms = lambda t: re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    documents, counts = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        documents[lang or ""].update(set(terms(text)))
        counts[lang or "", source or ""].update(terms(text))
    out = []
    for lang, source in counts:
        kept = sorted((t for t, n in documents[lang].items() if n >= 3), key=str.encode)
        others = [s for at, s in counts if at == lang]
        every = sum((counts[lang, s] for s in others), Counter())

        def share(count, t):
            return 1 + 1000000000 * (count[t] + 1) // (sum(count[k] for k in kept) + len(kept))

        f = lambda p, q: (p - q) ** 2 // q
        own = counts[lang, source]
        pairs = [(s, sum(f(share(own, t), share(counts[lang, s], t)) for t in kept)) for s in others if s != source]
        over = [(t, f(share(own, t), share(every, t))) for t in kept if own[t] and share(own, t) > share(every, t)]
        for part, items in (("pair", pairs), ("term", over)):
            ranked = sorted(items, key=lambda x: (-x[1], x[0].encode()))
            out += [(lang, source, part, item, value, rank) for rank, (item, value) in enumerate(ranked, 1) if part == "pair" or rank <= 200]
    return sorted(out)


@pytest.mark.parametrize("small", [False, True])
def test_source_audit_matches_its_definition(spark, monkeypatch, small):
    if small:  # many ranges, passes, flushes and blocks
        for name, value in {"RANGE_TERMS": 7, "RANGES_AT_ONCE": 3, "WORDS_HELD": 10, "TERMS_COMPARED": 20}.items():
            monkeypatch.setattr(source_audit, name, value)
    rng = random.Random(5)
    words = ["Été", "ÉTÉ", "a", "B", "b", "x1y", "日本", "don't", "🙂", "zé", "Zé"] + [f"{a}{b}" for a in "klmn" for b in "aeiou"]
    rows = [(" ".join(rng.choices(words, k=rng.randrange(12))), rng.choice(["pt", "en", "e"]), rng.choice(["s1", "s2", "S", None])) for _ in range(120)]
    rows += [(None, "pt", "s9"), ("", None, "s1"), ("one two", None, None), ("only", "xx", "a"), ("word " * 5000, "pt", "s1"), ("a\x00b", "en", "s1")]
    docs = spark.createDataFrame([(*r, "clash", 1) for r in rows], "text string, lang string, source string, entry string, ordinal long").repartition(3)
    assert sorted(map(tuple, source_audit.source_divergence(docs).collect())) == _plain_audit(rows)


def test_source_audit_of_an_empty_table(spark):
    assert source_audit.source_divergence(spark.createDataFrame([], "text string, lang string, source string")).count() == 0


def test_shares_are_exact_for_very_frequent_terms():
    n, total = np.array([9 * 10**12]), np.array([10**13 + 7])
    assert source_audit.shares(n, total).tolist() == [1 + 10**9 * 9 * 10**12 // (10**13 + 7)]
