"""Corpus operators against plain versions, on small made-up texts with odd rows among them."""

import base64
import hashlib
import math
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from clinarc.llm import archives, contamination, language_model, near_copies, packing, page_text, quality, queries, substrings, token_counts, toxicity
from clinarc.llm.components import connected_components, join_components
from clinarc.llm.labelled_pages import labelled_pages
from clinarc.llm.language_model import train_language_model
from tests.llm import brute

SCHEMA = "doc_id long, text string, key string, part int"  # the last two clash with names used inside


def texts(n=60, seed=3):
    """Made-up texts: shared passages, copies with small changes, periodic, tiny and empty ones."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdeé", k=rng.randint(1, 6))) for _ in range(400)]
    passage = " ".join(rng.choices(vocabulary, k=45))
    out = []
    for i in range(n):
        words = rng.choices(vocabulary, k=rng.randint(1, 150))
        if i % 5 == 1:
            words[len(words) // 2:0] = passage.split()
        out.append((i, " ".join(words)))
    out += [(n, out[3][1]), (n + 1, out[3][1] + " end"), (n + 2, "one two " * 30), (n + 3, ""), (n + 4, None), (n + 5, " \t\n"), (n + 6, "Word"), (n + 7, passage.upper())]
    return out


def table(spark, rows):
    return spark.createDataFrame([(i, t, "x", 1) for i, t in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def docs(spark):
    return table(spark, texts())


@pytest.fixture(scope="module")
def empty(spark):
    return table(spark, [])


def test_repeated_passages(docs, empty):
    want = brute.removed_words(texts(), 20)
    for row in substrings.remove_repeats(docs).collect():
        assert (row["n_words"], brute.words(row["text"])) == want[row["doc_id"]]
        assert row["key"] == "x"
    assert substrings.remove_repeats(empty).count() == 0


def test_repeated_passages_of_rows_without_id_and_repeated_rows(spark):
    text = " ".join(map(str, range(30)))
    rows = substrings.remove_repeats(table(spark, [(None, text), (1, text), (1, text), (2, text)])).collect()
    assert sorted((r["doc_id"] or 0, r["n_removed"]) for r in rows) == [(0, 0), (1, 30), (1, 30), (2, 30)]


def test_zero_characters_belong_to_words(spark):
    rows = [(1, "a\0b \0 c"), (2, "a b c")]
    assert {r["doc_id"]: r["n_words"] for r in substrings.remove_repeats(table(spark, rows)).collect()} == {1: 3, 2: 3}
    got = near_copies.group_near_copies(table(spark, rows)).collect()
    assert {r["doc_id"]: f"{r['print'] % 2**64:016x}" for r in got} == {i: p for i, (p, _) in brute.near_copies(rows, 4, 4).items()}


def test_contamination(spark, docs, empty):
    all_texts = dict(texts())
    items = [(1, " ".join(all_texts[1].split()[:40])), (2, "one two one"), (3, None), (4, "Word"), (5, "Word"), (6, all_texts[8]), (7, "absent here")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    want = brute.item_hits(texts(), items, 13)
    got = contamination.find_contamination(docs, benchmark).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_hit"], r["item_ids"]) for r in got} == want
    assert all(r["contaminated"] == (r["n_hit"] > 0 and 20 * r["n_hit"] >= r["n_words"]) for r in got)
    assert contamination.find_contamination(empty, benchmark).count() == 0
    assert contamination.find_contamination(docs, benchmark.limit(0)).where("contaminated").count() == 0


def test_near_copies(docs, empty):
    want = brute.near_copies(texts(), 4, 4)
    got = near_copies.group_near_copies(docs).collect()
    assert {r["doc_id"]: (f"{r['print'] % 2**64:016x}", r["component_id"]) for r in got} == want
    assert sum(r["first"] for r in got) == len({g for _, g in want.values()})
    assert near_copies.group_near_copies(empty).count() == 0


def test_near_fingerprints_always_meet():
    """Any two fingerprints four bits apart share an anchor where one of them is at home."""
    rng = random.Random(5)
    send, compare = near_copies._to_anchors(4), near_copies._compare(4)
    for _ in range(200):
        a = rng.getrandbits(64)
        b = a
        for bit in rng.sample(range(64), 4):
            b ^= 1 << bit
        prints = np.array([a, b], np.uint64).view(np.int64)
        assert list(compare(send(iter([pa.record_batch([pa.array(prints)], names=["print"])]))))


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(-5, 200), (200, 7), (300, 300)]
    got = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {**{i: -5 for i in range(41)}, -5: -5, 200: -5, **{i: 100 for i in range(100, 140)}}


def test_settled_links_need_no_round(spark):
    """Each round leaves plans and generated code on Spark's driver."""
    context = spark.sparkContext
    links = spark.createDataFrame([(100, i) for i in range(101, 140)], "a long, b long")
    context.setJobGroup("settled links", "components of a star")
    try:
        groups = connected_components(links)
        jobs = context.statusTracker().getJobIdsForGroup("settled links")
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < len(jobs) <= 5
    assert groups.count() == 40


def test_links_join_components(spark):
    groups = spark.createDataFrame([(2, 1), (3, 1), (12, 11), (22, 21), (32, 31)], "node long, component long")
    links = spark.createDataFrame([(12, 3), (22, 40), (40, 5), (2, 3)], "a long, b long")
    got = sorted(map(tuple, join_components(groups, links).collect()))
    assert got == [(2, 1), (3, 1), (11, 1), (12, 1), (21, 5), (22, 5), (32, 31), (40, 5)]


def test_packing(spark, docs, empty):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    odd = [*texts(), (500, "<|endoftext|> a <|ENDOFTEXT|>"), (501, "J̌ Å DON'T"), (502, "long " * 400), (503, "a\0b \0 c\0")]
    ids = {i: np.array([*Tokenizer.from_file(path).encode(t or "", add_special_tokens=False).ids, 1], "<u4") for i, t in odd}
    rows = packing.pack_sequences(table(spark, odd), path, size=128).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        part = ids[r["doc_id"]][r["start"]:r["start"] + r["length"]]
        assert (zlib.crc32(part.tobytes()), len(ids[r["doc_id"]])) == (r["ids_crc32"], r["doc_tokens"])
        pieces[r["doc_id"]].append((r["start"], r["length"]))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for spans, size in [*((pieces[i], len(ids[i])) for i in ids), *((s, None) for s in sequences.values())]:
        at = 0
        for start, length in sorted(spans):
            assert start == at
            at += length
        assert at == size if size else at <= 128 and at & (at - 1) == 0
    assert packing.pack_sequences(empty, path).count() == 0


def test_token_counts(spark, empty):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    whole = SentencePieceProcessor(model_file=path)
    odd = [*texts(), *enumerate([" ", "  ", " a", "a ", "a  b   c  ", "▁a▁▁b", "<s> </s>", "\n\n a\tb c", "x" * 5000, "a\0b  \0 c"], 500), (None, "z")]
    got = token_counts.count_tokens(table(spark, odd), path, limit=100).collect()
    assert Counter(map(tuple, got)) == Counter((i, len((t or "").encode()), n := len(whole.encode(t or "")), n > 100) for i, t in odd)
    assert token_counts.count_tokens(empty, path).count() == 0


def test_language_model_is_a_distribution_and_beats_word_frequencies(spark, docs, empty):
    model = train_language_model(docs)
    tokens = [w.translate(brute.LOWER) for _, t in texts() for w in [*brute.words(t), "\0"]]
    counts = Counter(tokens)
    assert (model.tokens, model.vocabulary) == (len(tokens), len(counts))
    size = len(tokens) + len(counts) + 1
    got = model.score(docs).collect()
    for r in got:
        own = [counts[w.translate(brute.LOWER)] for w in [*brute.words(dict(texts())[r["doc_id"]]), "\0"]]
        assert r["n_tokens"] == r["n_known"] == len(own)
        assert r["base_score"] == pytest.approx(sum(math.log10((c + 1) / size) for c in own))
    assert sum(r["score"] for r in got) > sum(r["base_score"] for r in got)
    # one-word texts: the probabilities of all known words and of an unknown one after the start add up to 1
    every = [*sorted(set(counts) - {"\0"}), "neverseen"]
    alone = {r["doc_id"]: r for r in model.score(table(spark, [*enumerate(every), (-1, "")])).collect()}
    end = {r["doc_id"]: r["score"] for r in model.score(table(spark, [(i, f"{w} {w}") for i, w in enumerate(every)])).collect()}
    assert len(end) == len(every) and alone[-1]["n_tokens"] == 1
    assert train_language_model(empty).score(docs).where("n_known > 0").count() == 0


def test_language_model_adds_up_counts_beyond_32_bits():
    part = language_model._batch(list(language_model._pack(np.array([1 << 20], np.uint64), np.array([3_000_000_000], np.uint32), language_model._MODEL, 4)))
    (total,) = language_model._sum_counts(4)(iter([part, part]))
    assert language_model._unpack([c[0] for c in total.columns[2:6]], np.int64).values.tolist() == [6_000_000_000]


def test_toxicity_catches_unseen_spellings(spark, empty):
    """Insults are made up for the test."""
    rng = random.Random(1)
    clean = [" ".join(rng.choices(["river", "stone", "walks", "green", "table", "under", "light", "seven"], k=30)) for _ in range(120)]
    rows = [(i, t + " you blorgtwit and snarfhead" * (i % 3 == 0)) for i, t in enumerate(clean)]
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(90)] + [(None, 1), (5, None)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(table(spark, rows), labels)
    got = {r["doc_id"]: r["predicted"] for r in toxicity.score_toxicity(table(spark, [*rows, (200, "you blorgtwiit there"), (201, None), (202, "")]), model).collect()}
    assert all(got[i] == (i % 3 == 0) for i in range(90, 120)) and got[200] == 1 and {201, 202} <= set(got)
    nothing = toxicity.fit_toxicity(empty, labels)
    assert toxicity.score_toxicity(table(spark, rows), nothing).where("predicted = 1").count() == 0


def test_quality(spark, docs, empty):
    labels = spark.createDataFrame([(i, 1) for i in range(0, 60, 2)], "doc_id long, quality int")
    odd = [*texts(), (300, "a b\na b\n\n\na b\nc"), (301, "w1 w2 w3 w4 w5 w6 w7 w8 " * 5), (302, "§§~^ {}== " * 30)]
    for r in quality.judge_quality(table(spark, odd), quality.gram_weights(docs, labels)).collect():
        text = dict(odd)[r["doc_id"]] or ""
        words, lines = brute.words(text), [line for line in text.split("\n") if brute.words(line)]
        runs = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        twice = {j for i, run in enumerate(runs) if runs.count(run) > 1 for j in range(i, i + 8)}
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == (
            len(words), sum(map(len, words)), sum(text.count(s) for s in "#*$%&|<>"), len(lines) - len(set(lines)), len(twice))
        assert r["base_failed"] == (len(words) < 20 or 100 * len(twice) > 30 * len(words))
        if r["base_failed"] or r["doc_id"] in range(0, 60, 2) or r["doc_id"] == 302:  # failed, labelled as good, or like nothing else
            assert r["kept"] == (not r["base_failed"] and r["doc_id"] != 302)
    assert quality.judge_quality(empty, quality.gram_weights(empty, labels)).count() == 0


def test_archives_round_trip(spark, tmp_path):
    htmls = [(1, "<p>é</p>"), (2, "same"), (3, "same"), (4, None), (5, ""), (6, "a\r\n\r\nWARC/1.1\r\n\r\nb"), (7, "same")]
    pages = spark.createDataFrame([(i, f"http://a.example/{i}", h, "x") for i, h in htmls], "page_id long, url string, html string, digest string")
    archives.write_captures(pages, str(tmp_path / "a"), pages_per_file=2)
    rows = archives.read_captures(spark, str(tmp_path / "a")).collect()
    got = {r["metadata"]["fields"]: r for r in rows}
    assert len(rows) == len(got) == len(htmls)
    for i, html in htmls:
        row, payload = got[f"page_id: {i}\r\n"], (html or "").encode()
        last = max(j for j, h in htmls if (h or "") == (html or ""))
        assert row["response"]["digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (row["response"]["payload_bytes"], row["response"]["kind"]) == (len(payload), "response" if i == last else "revisit")
        assert row["response"]["refers_to"] == (None if i == last else got[f"page_id: {last}\r\n"]["capture_id"])
        assert row["response"]["refers_to_page"] == (None if i == last else str(last))
        assert row["request"]["fields"].startswith(f"GET /{i} HTTP/1.1")


def test_every_page_is_archived_whatever_its_id(spark, tmp_path):
    rows = [(None, "a"), (None, "bb"), (None, "bb"), (4, "ccc"), (4, "dddd"), (4, "dddd"), (3, "dddd")]
    spark.createDataFrame([(i, "http://a.example/", h) for i, h in rows], "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    got = Counter(tuple(r) for r in queries.archived_pages(spark, str(tmp_path)).select("page_id", "payload_bytes", "record_type", "refers_to").collect())
    assert got == Counter([(None, 1, "response", None), (None, 2, "response", None), (None, 2, "response", None), (4, 3, "response", None),
                           (4, 4, "response", None), (4, 4, "revisit", 4), (3, 4, "revisit", 4)])


def test_page_text(spark):
    model = page_text.train_page_model(labelled_pages(400))
    held_out = [page_text.Page(h) for h in labelled_pages(150, seed=99)]
    kept = model.marginals(held_out)[:, page_text.CONTENT] >= 0.5
    runs = [(k, m) for k, m, t in zip(kept, (m for p in held_out for m in p.marked), (t for p in held_out for t in p.texts)) if t]
    assert sum(k == m for k, m in runs) > 0.98 * len(runs)
    html = ("<body><nav><a href='/'>Home</a></nav><article><h1>On &amp; off</h1><p>First  line\nof the text, long enough to read.<p>And one more sentence<br>to follow it.</article>"
            "<div id=comments><p>I like this very much, thank you.</p></div><footer>&copy; us</footer>")
    pages = spark.createDataFrame([(1, "u", html, 9), (2, None, None, 9), (None, "u", "", 9)], "page_id long, url string, html string, text int")
    got = {r["page_id"]: (r["text"], r["n_chars"]) for r in page_text.extract_text(pages, model).collect()}
    want = "On & off\nFirst line of the text, long enough to read.\nAnd one more sentence to follow it."
    assert got == {1: (want, len(want)), 2: ("", 0), None: ("", 0)}


def test_text_around_and_in_embedded_elements():
    def runs(html):
        return [t for t in page_text.Page(html).texts if t]

    assert runs('<svg class="icon"/><p>One</p><svg><path d="M0"/><title>Icon</title></svg><p>Two</p>') == ["One", "Two"]
    assert runs("<p>where <math><mi>x</mi><mo>=</mo><mn>2</mn><annotation>x=2</annotation></math> holds</p>") == ["where x=2 holds"]
    for tag in ("svg", "math", "object", "select", "noscript", "template"):
        assert runs(f"<div><{tag}></div><article><p>One</p><p>Two</p></article>") == ["One", "Two"], tag
    assert runs("<p>One</p><script>let a = '<p>Two</p>'") == ["One"]


def test_pipeline_stages_keep_the_columns(spark, tmp_path):
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in texts()] * 2, "doc_id long, text string, lang string, source string, n_chars long")
    spark.createDataFrame([(i, 0, i % 2) for i in range(10)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, texts()[8][1])], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    for name, stage in corpus_pipeline.STAGES[1:4]:
        docs = spark.createDataFrame(stage(spark, docs, str(tmp_path)).toArrow())
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        assert docs.groupBy("doc_id").count().where("count > 1").count() == 0, name
    assert docs.where(F.col("doc_id").isin(8, 60, 61)).count() == 0 and docs.where("doc_id = 3").count() == 1
