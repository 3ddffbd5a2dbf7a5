"""Text operators against brute-force versions, library results and round trips on small made-up rows."""

from __future__ import annotations

import hashlib
import random
import time
import zlib
from array import array
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from erario.llm import chat_format, contamination, exact_copies, likelihood, near_copies, sentence_pieces, token_counts, token_files, toxicity
from erario.llm.common import shared_folder
from erario.llm.jobs import BYTE_BPE, PIECE_BPE, tokenizer_file
from erario.llm.main_text import main_text
from erario.llm.recurrent_model import CLASSES, HIDDEN, VOCABULARY, WORDS, RecurrentModel

SCHEMA = "doc_id long, text string, source string, hash string, row long"  # extra columns clash with working names
ODD = ["", None, "a", "a", " a\n", "a  b", "x\n y ", "don't 's ,, it's.", "a<|endoftext|> b", "日本語 テスト。", "é" * 60, "🙂🙂 x", "w " * 3000, "\x00a b"]


def _docs(spark, texts, ids=None):
    return spark.createDataFrame([(i, t, None, "h", 7) for i, t in zip(ids or range(len(texts)), texts)], SCHEMA)


def _prose(rng, n):
    return " ".join(rng.choice(["la", "re", "ti", "mo"]) + rng.choice(["ver", "sol", "nim", "que", "dor"]) + str(rng.randrange(9)) for _ in range(n))


def _kept(docs):
    return sorted(((r["doc_id"], r["text"]) for r in docs.collect()), key=repr)


@pytest.mark.parametrize("content_hash", [F.md5, lambda c: F.substring(F.md5(c), 1, 1)])
def test_exact_copies_match_brute_force(spark, content_hash):
    texts = ODD + ["a b c", "a b  c", "abc", "abd"]
    plain = [(t or "").translate({i: None for i in (32, *range(9, 14))}) for t in texts]
    got = {r["doc_id"]: r for r in exact_copies.copy_groups(_docs(spark, texts), content_hash).collect()}
    for i, p in enumerate(plain):
        group = [j for j, q in enumerate(plain) if q == p]
        keep = min(group, key=lambda j: (-len(texts[j] or ""), j))
        r = got[i]
        assert (r["keep_id"], r["group_size"], r["kept"]) == (keep, len(group), i == keep)
        assert r["text_sha256"] == hashlib.sha256(p.encode()).hexdigest()


def test_dropping_exact_copies_keeps_one_of_repeated_rows(spark):
    docs = _docs(spark, ["x y", "x y", "xy", "z", None, ""], [1, 1, 2, 3, None, 5])
    assert _kept(exact_copies.drop_copies(docs)) == sorted([(1, "x y"), (3, "z"), (5, "")], key=repr)


def test_benchmark_items_match_brute_force(spark):
    rng = random.Random(1)
    items = [_prose(rng, n) for n in (4, 5, 12, 40)] + [None]
    long = _prose(rng, 4000).split()
    texts = [None, "", items[1].upper(), " ".join(long[:2000] + items[2].split() + long[2000:]), " ".join(items[3].split()[:-3]), " ".join(items[3].split()[:20]), items[0]]
    shingles = lambda t: {tuple(w[i:i + 5]) for w in [(t or "").lower().split()] for i in range(len(w) - 4)}
    expected = {(d, i) for d, t in enumerate(texts) for i, q in enumerate(items) if shingles(q) and len(shingles(q) & shingles(t)) >= 0.8 * len(shingles(q))}
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = contamination.contained_items(_docs(spark, texts), benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == expected and len(expected) == 3
    assert {i for i, _ in _kept(contamination.drop_contaminated(_docs(spark, texts), benchmark))} == {0, 1, 5, 6}


def test_near_copies(spark):
    rng = random.Random(2)
    base, other = _prose(rng, 300).split(), _prose(rng, 300).split()
    edited = lambda i: " ".join(base[:i] + ["new"] + base[i + 1:])
    texts = [" ".join(base), edited(20), edited(150), "  ".join(base).upper(), " ".join(other), " ".join(base[:100] + other[100:]), "two words", "two  words", "", None]
    rows = near_copies.near_copy_classes(_docs(spark, texts)).collect()
    assert {r["doc_id"]: r["class_id"] for r in rows} == {0: 0, 1: 0, 2: 0, 3: 0, 4: 4, 5: 5, 6: 6, 7: 6, 8: 8, 9: 8}
    assert {i for i, _ in _kept(near_copies.drop_near_copies(_docs(spark, texts)))} == {0, 4, 5, 6, 8}


def _framed_pages():
    """Made-up pages, each with one edited copy; the frame that all share puts them into the same buckets."""
    rng = random.Random(3)
    frame, texts = _prose(rng, 170), []
    for _ in range(120):
        own = _prose(rng, 30).split()
        texts += [f"{frame} {' '.join(own)}", f"{frame} {' '.join(w if k % 11 else 'new' for k, w in enumerate(own))}"]
    return texts


def test_the_corpus_keeps_one_of_each_page_and_its_edited_copy(spark):
    stage = dict(corpus_pipeline.STAGES)["near copies"]
    assert {r["doc_id"] for r in stage(spark, _docs(spark, _framed_pages()), "").collect()} == set(range(0, 240, 2))


def test_near_copies_among_many_pages_with_a_common_frame(spark, monkeypatch):
    texts = _framed_pages()
    expected = {i: i - i % 2 for i in range(len(texts))}
    for block in (near_copies.BLOCK_TEXTS, 50):
        monkeypatch.setattr(near_copies, "BLOCK_TEXTS", block)
        assert {r["doc_id"]: r["class_id"] for r in near_copies.near_copy_classes(_docs(spark, texts)).collect()} == expected


def test_alignment_needs_order():
    a = np.arange(100, dtype=np.uint32)
    assert near_copies.aligned(a, np.delete(a, [3, 50]))
    assert not near_copies.aligned(a, np.roll(a, 50)) and not near_copies.aligned(a, a[:70])


def test_alignment_survives_a_missing_repeated_line():
    line, text = np.arange(15), np.arange(100, 500).reshape(10, 40)
    a = np.concatenate([np.concatenate([line, part]) for part in text]).astype(np.uint32)
    assert near_copies.aligned(a, a[15:]) and near_copies.aligned(a[15:], a)
    assert not near_copies.aligned(a, np.roll(a, 275))


def test_token_counts_and_files_match_the_library(spark):
    encoder = token_files.load_tokenizer(open(tokenizer_file(BYTE_BPE), encoding="utf-8").read())
    ids = [encoder.encode(t or "", add_special_tokens=False).ids for t in ODD]
    got = {r["doc_id"]: r for r in token_counts.count_tokens(_docs(spark, ODD), tokenizer_file(BYTE_BPE), chunk=500).collect()}
    assert [got[i]["n_tokens"] for i in range(len(ODD))] == [len(x) for x in ids]
    docs = _docs(spark, ODD)
    rows = token_files.digest_token_files(token_files.write_token_files(docs, tokenizer_file(BYTE_BPE), shared_folder(docs, "ids"), 2)).collect()
    start = 0
    for r, x in zip(sorted(rows, key=lambda r: r["doc_id"]), ids):
        assert (r["start"], r["n_tokens"], r["ids_crc32"]) == (start, len(x) + 1, zlib.crc32(array("I", [*x, 2]).tobytes()))
        start += len(x) + 1


def test_sentence_pieces_match_the_library(spark):
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_file=tokenizer_file(PIECE_BPE))
    for r in sentence_pieces.encode_and_decode(_docs(spark, ODD), tokenizer_file(PIECE_BPE)).collect():
        text = ODD[r["doc_id"]] or ""
        assert r["piece_ids"] == library.encode(text) and r["decoded"] == text


def test_unigram_viterbi_finds_the_best_split():
    pieces = {p: (i, s) for i, (p, s) in enumerate({"▁": -3.0, "a": -2.0, "b": -2.0, "ab": -3.5, "▁a": -2.5, "ba": -1.0, "bab": -9.0}.items())}
    model = sentence_pieces.PieceModel(pieces, False, None, 99)

    def best(word):
        splits = [[]] if not word else [[word[:n], *rest] for n in range(1, len(word) + 1) if word[:n] in pieces for rest in [best(word[n:])]]
        return max(splits, key=lambda s: sum(pieces[p][1] for p in s))
    words = ["▁ab", "▁abab", "▁baba", "▁a"]
    assert model.encode_words(words) == [[pieces[p][0] for p in best(w)] for w in words]


def test_toxicity_on_held_out_rows(spark):
    rng = random.Random(3)  # made-up words stand for insults
    texts = [_prose(rng, 60) + (" zorgaf " + rng.choice(["blixtor", "blixtora"]) if i % 3 == 0 else "") for i in range(300)] + [None, ""]
    docs = _docs(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(200)] + [(None, 1)], "doc_id long, toxic int")
    got = {r["doc_id"]: r for r in toxicity.score(docs, toxicity.fit(docs, labels)).collect()}
    assert len(got) == 302 and all(0 <= r["score"] <= 1 for r in got.values())
    assert sum(got[i]["predicted"] == (i % 3 == 0) for i in range(200, 300)) >= 97
    assert got[300]["predicted"] == got[301]["predicted"] == 0
    assert {r["score"] for r in toxicity.score(docs, toxicity.fit(docs, labels.limit(0))).collect()} == {0.0}


def test_likelihood_base_and_model(spark):
    rng = random.Random(4)
    texts = [" ".join(rng.choice(["a", "b", "c"] if i % 2 else ["x", "y", "Z"]) for _ in range(80)) for i in range(120)] + [None, "never seen"]
    held = F.col("doc_id") >= 100
    rows = likelihood.score_documents(_docs(spark, texts), held).collect()
    words = [[*(t or "").lower().split(), ""] for t in texts]
    counts = Counter(w for t in words[:100] for w in t)
    total = sum(counts.values())
    for r in rows:
        w = words[r["doc_id"]]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(w), sum(x in counts for x in w), total)
        assert r["base_score"] == pytest.approx(sum(np.log10((counts[x] + 0.1) / (total + 0.1 * (len(counts) + 1))) for x in w))
    unseen = [r for r in rows if 100 <= r["doc_id"] < 120]
    assert sum(r["score"] for r in unseen) > 0.9 * sum(r["base_score"] for r in unseen)  # the state knows which half of the words to expect


def test_likelihood_learns_from_short_texts_and_ends(spark):
    rng = random.Random(5)
    texts = [" ".join(rng.choice("abcd") for _ in range(rng.randint(1, 12))) + " stop" for _ in range(300)]
    rows = likelihood.score_documents(_docs(spark, texts), F.col("doc_id") >= 250).where("held_out").collect()
    assert sum(r["score"] for r in rows) > 0.9 * sum(r["base_score"] for r in rows)  # every text ends after "stop", and only there


def test_pieces_of_a_long_text_without_spaces():
    import sentencepiece

    path, rng = tokenizer_file(PIECE_BPE), random.Random(8)
    text = "".join(rng.choice(["the", "ção", "x", "日", "ing", "-"]) for _ in range(100_000))
    with open(path, "rb") as f:
        codec = sentence_pieces.PieceCodec(sentence_pieces.PieceModel.load(f.read()))
    start = time.process_time()
    ids = np.frombuffer(codec.encode([text])[0], np.int32).tolist()
    assert time.process_time() - start < 10
    assert ids == sentencepiece.SentencePieceProcessor(model_file=path).encode(text) and codec.decode(ids) == text


def test_recurrent_gradients_restart_with_each_text():
    model = RecurrentModel.start(np.ones(VOCABULARY))
    model.weights = {k: (v.astype(np.float64) + np.random.default_rng(1).normal(0, 0.1, v.shape)) for k, v in model.weights.items()}
    texts = [np.random.default_rng(n).integers(0, VOCABULARY, n) for n in (2, 4, 3)]
    tokens = np.zeros((6, 2), np.int64)
    tokens[:, 0], tokens[:3, 1] = np.concatenate(texts[:2]), texts[2]
    goes_on = np.ones((6, 2))
    goes_on[0] = goes_on[2, 0] = 0
    _, found = model.gradients(np.zeros((2, HIDDEN)), tokens, goes_on, np.array([6, 3]))
    loss = lambda: -model.score_texts(texts).sum() / 9
    for name, at in (("u", (2, 7)), ("u", (3, 40)), ("x", (texts[1][0], 20)), ("cb", (5,)), ("w", (texts[2][1] // WORDS, 3, 5))):
        weight, kept = model.weights[name], model.weights[name][at]
        weight[at] = kept + 1e-4
        more = loss()
        weight[at] = kept - 1e-4
        assert found[name][at] == pytest.approx((more - loss()) / 2e-4, rel=1e-2, abs=1e-7)
        weight[at] = kept


def test_recurrent_gradients_match_differences():
    model = RecurrentModel.start(np.ones(VOCABULARY))
    model.weights = {k: (v.astype(np.float64) + np.random.default_rng(1).normal(0, 0.1, v.shape)) for k, v in model.weights.items()}
    tokens = np.random.default_rng(2).integers(0, CLASSES * WORDS, (5, 3))
    _, found = model.gradients(np.zeros((3, HIDDEN)), tokens)
    loss = lambda: -model.score_texts([tokens[:, i] for i in range(3)]).sum() / tokens.size
    for name, at in (("u", (2, 7)), ("u", (3, 40)), ("x", (tokens[0, 0], 20)), ("cb", (5,)), ("c", (1, 4))):
        model.weights[name][at] += 1e-3
        up = loss()
        model.weights[name][at] -= 2e-3
        slope = (up - loss()) / 2e-3
        model.weights[name][at] += 1e-3
        assert found[name][at] == pytest.approx(slope, rel=0.05, abs=1e-4)


def test_toxicity_with_very_few_labels(spark):
    # made-up insults; ids are tried so that the labelled rows fall into either half of the sample, or into both
    texts = ["you zorgful blatwit zorgful", "the calm river runs to the sea", "zorgful blatwit zorgful", "the calm sea runs", "", None]
    for ids in ([1, 2], [1, 3], [4, 6], [5, 9], [10, 12], [20, 25]):
        docs = _docs(spark, texts, [*ids, 100, 101, 102, 103])
        labels = spark.createDataFrame([(ids[0], 1), (ids[1], 0), (999, 1), (None, 0), (101, None)], "doc_id long, toxic int")
        got = {r["doc_id"]: r for r in toxicity.score(docs, toxicity.fit(docs, labels)).collect()}
        assert got[100]["score"] > got[101]["score"] and got[102]["score"] == got[103]["score"] <= got[101]["score"]
        assert [got[i]["predicted"] for i in (100, 101, 102)] == [1, 0, 0]
    for known in ([(ids[0], 1)], [(998, 1), (ids[1], 0)], []):  # one class has no text to learn from
        labels = spark.createDataFrame(known, "doc_id long, toxic int")
        assert {r["score"] for r in toxicity.score(docs, toxicity.fit(docs, labels)).collect()} == {0.0}
        assert toxicity.drop_toxic(docs, toxicity.fit(docs, labels)).count() == len(texts)
    assert toxicity.score(docs.limit(0), toxicity.fit(docs.limit(0), labels)).count() == 0


def test_main_text_leaves_the_frame_out():
    page = ('<html><head><title>t</title><script>var a="</p>";</script></head><body><nav><ul><li><a href="/">Home</a></ul><div class="ad">Buy, now</div>'
            "<article><h1>A &amp; B</h1><p><b>One,\n two<br>three<p>Four &eacute;</p></article><div id=comments><p>Nice, very nice, really</p></div><footer>&copy; x</footer>")
    assert main_text(page) == "A & B One, two three Four é"
    assert main_text("") == main_text("<nav>only a menu</nav>") == ""


def test_main_text_finds_articles_inside_frames():
    prose = "<p>" + "One, two, three and more words. " * 9 + "</p>"
    text = " ".join(["One, two, three and more words."] * 9)
    article, menu = f"<article><h1>A</h1>{prose}</article>", "<nav><a href=/>Home</a></nav>"
    aside = "<aside><article><p>Another story, in short</p></article></aside>"
    assert main_text(f'<body>{menu}<div class="layout has-sidebar">{article}{aside}</div>') == f"A {text}"
    assert main_text(f"<body><form>{menu}{article}<footer>x</footer></form>") == f"A {text}"
    assert main_text(f"<body><form>{menu}<div>{prose}{prose}</div></form>") == f"{text} {text}"
    assert main_text(f"<body><article><p>Short</p></article><div id=comments>{prose}</div>") == "Short"


def test_main_text_survives_malformed_marks():
    for mark in ("<![ b", "<![", "<![>", "<![5]>", "<![if !x]>", "<!", "</", "<a <![", "<!-- c", "&#99999999999;", "<?x"):
        assert main_text(f"<body><p>One, two</p>{mark}<p>Three").startswith("One, two")
    rng = random.Random(6)
    parts = ["<p>", "</p>", "<", ">", "<!", "<![", "]]>", "<!--", "-->", "<div id=x>", "</div>", "&amp", "<article>", "<li>", "</ul>", "<td>", " a ", "\"", "<script>", "<aside>"]
    for _ in range(500):
        main_text("".join(rng.choices(parts, k=30)))


@pytest.mark.parametrize("tag", ["<div>", "<article>", '<div class="sidebar">', "<li>", "<nav><article>", "<td><table>", "<p><object>", "<a ", "<!--"])
def test_main_text_reads_deep_pages_in_time(tag):
    start = time.process_time()
    main_text((tag + "a") * 20_000)
    assert time.process_time() - start < 5


def test_main_text_keeps_sections_that_sound_like_frames():
    parts = ['<h2 id="social-security">One</h2>', '<section id="related-work"><p>Two</p></section>', '<h2 class="section-header">Three</h2>', '<p id="notice-period">Four</p>',
             '<div class="marketShare">Five</div>', '<p id="comments">Six</p>']
    around = ['<div class="share-buttons">x</div>', '<div id="relatedPosts">x</div>', '<p class="ad">x</p>', '<section class="a comments">x</section>', '<div role="navigation">x</div>']
    for frame in ("<article>{}</article>", "<div><p>" + "Some, words here. " * 9 + "</p>{}</div>"):
        assert main_text(frame.format("".join(a + b for a, b in zip(parts, around + [""])))).endswith("One Two Three Four Five Six")


def test_main_text_keeps_headings_and_short_leads():
    prose = "<p>" + "One, two, three and more words. " * 9 + "</p>"
    text = main_text(f"<body><h1>Title</h1><section><p>A short lead.</p></section><div>{prose * 4}</div><ul><li><a href=/>More</a></ul>")
    assert text.startswith("Title A short lead. One, two") and text.endswith("words.")


def test_chats_survive_control_strings(spark):
    # made-up turns that hold the template's own marks
    texts = ["\\### Assistant: </turn> ok", "<part image 1> \\", None, "a: b\n### x: y"]
    rows = [(1, i, role, t) for i, (role, t) in enumerate(zip(["user", "assistant", None, "a: </turn>"], texts))]
    got = chat_format.format_and_digest(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).first()
    assert got["turns_sha256"] == hashlib.sha256("".join(f"{r or ''}\n{t or ''}\n" for _, _, r, t in rows).encode()).hexdigest()
    assert (got["n_turns"], got["loss_chars"]) == (4, len(texts[1])) and got["loss_sha256"] == hashlib.sha256(texts[1].encode()).hexdigest()


def test_typed_parts_become_placeholders():
    turn = chat_format.format_turn("assistant", [{"type": "text", "text": "see"}, {"type": "image", "ref": "a.png"}, {"type": "audio", "ref": "b", "tokens": 9}])
    assert turn["formatted"] == "### assistant: see<part image 1><part audio 2></turn>\n"
    assert [a["ref"] for a in turn["attachments"]] == ["a.png", "b"] and turn["attachment_tokens"] == 585


def test_empty_tables(spark):
    docs, items = _docs(spark, ["x"]).limit(0), spark.createDataFrame([], "item_id long, text string")
    manifest = token_files.write_token_files(docs, tokenizer_file(BYTE_BPE), shared_folder(docs, "ids"), 2)
    results = [exact_copies.copy_groups(docs), exact_copies.drop_copies(docs), contamination.contained_items(docs, items), near_copies.near_copy_classes(docs),
               token_counts.count_tokens(docs, tokenizer_file(BYTE_BPE)), token_files.digest_token_files(manifest),
               sentence_pieces.encode_and_decode(docs, tokenizer_file(PIECE_BPE)), likelihood.score_documents(docs, F.lit(False))]
    assert [r.count() for r in results] == [0] * len(results)
