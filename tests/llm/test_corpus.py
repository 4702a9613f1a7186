"""Corpus operators against plain versions of themselves, on small invented texts with odd rows among them."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cabflow.llm import components, contamination, lm, mixing, ngram_join, pages, paragraphs, pii, quality, suffixes, warc
from cabflow.llm import textblocks as tb
from cabflow.llm.steps import stored

SCHEMA = "doc_id long, text string, source string, n_words long, spans string"


def words(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice("alpha beta gamma delta eps zeta eta theta iota kappa".split()) + str(rng.randint(0, 30)) for _ in range(n))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Invented texts: copies, near copies, shared lines, blanks, a null and a single very long word."""
    rng = random.Random(1)
    base, line = words(rng, 120), words(rng, 40)
    texts = [base, base, base.replace("alpha", "ALPHA", 3), base + " tail", " ".join(base.split()[:60]), None, "", " \n\t", "one", "ß" * 3000]
    texts += [words(rng, 80) + "\n" + line + "\n" + words(rng, 10) for _ in range(6)] + [words(rng, 100) for _ in range(10)]
    near = base.split()
    for i in range(12):
        near[7 * i] = f"new{i}"
        texts.append(" ".join(near))
    out = [(i, t, "ab"[i % 2] if i % 5 else None, 1, "x") for i, t in enumerate(texts)]
    return [*out, out[0], out[12]]  # repeated rows


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def shingles(text: str | None, size: int) -> frozenset:
    w = (text or "").encode().lower().split()
    return frozenset(tuple(w[i : i + size]) for i in range(max(1, len(w) - size + 1))) if w else frozenset()


@pytest.mark.parametrize(("size", "part"), [(3, 90), (5, 80)])
def test_similar_groups_are_the_components_of_all_links(docs, rows, size, part):
    sets = {i: shingles(t, size) for i, t, *_ in rows}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= part * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = ngram_join.similar_groups(docs, size=size, threshold=ngram_join.Threshold(part)).collect()
    assert sorted(map(tuple, found)) == sorted((i, len(sets[i]), group[i]) for i, *_ in rows)


def test_only_documents_similar_to_a_kept_one_go(spark, docs, rows):
    # Invented texts: two with one key, and a chain in which each text shares most words with the next one.
    rng = random.Random(2)
    chain = words(rng, 400).split()
    texts = [(1, "a b c d e f g"), (5, "a b c d e f g"), (5, "z y x w v u"), (None, "a b c d e f g")] + [(10 + i, " ".join(chain[8 * i : 8 * i + 100])) for i in range(12)]
    for table, given in ((spark.createDataFrame(texts, "doc_id long, text string"), texts), (docs, [r[:2] for r in rows])):
        kept = [(r.doc_id, r.text) for r in ngram_join.one_of_each_group(table).collect()]
        assert given is not texts or {(1, "a b c d e f g"), (5, "z y x w v u"), (10, texts[4][1])} <= set(kept)
        sets = {row: shingles(row[1], 5) for row in given}
        similar = lambda a, b: 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
        for row in given:
            others = [x for x in set(kept) if x != row and sets[x] and similar(x, row)]
            assert bool(others) != (row in kept), row


def test_components_are_the_same_in_one_task_and_in_rounds(spark, monkeypatch):
    random_edges = np.random.default_rng(5).integers(0, 900, (500, 2)).tolist() + [[i, i + 1] for i in range(1000, 1060)]
    edges = spark.createDataFrame(random_edges, "a long, b long")
    once = sorted(map(tuple, components.connected_components(edges).collect()))
    monkeypatch.setattr(components, "FEW_EDGES", 0)
    assert once == sorted(map(tuple, components.connected_components(edges).collect()))
    assert (1060, 1000) in once


def test_large_families_spread_over_parts(spark, monkeypatch):
    # Invented near copies of three texts.
    rng = random.Random(3)
    base = [words(rng, 300).split() for _ in range(3)]
    texts = []
    for i in range(60):
        copy = list(base[i % 3])
        copy[i % 50] = f"new{i}"
        texts.append((i, " ".join(copy)))
    monkeypatch.setattr(ngram_join, "BLOCK_SHINGLES", 2000)
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in ngram_join.similar_groups(docs).collect()}
    assert found == {i: i % 3 for i in range(60)}
    assert sorted(r.doc_id for r in ngram_join.one_of_each_group(docs).collect()) == [0, 1, 2]


def test_repeated_bytes_match_a_scan_in_key_order(docs, rows):
    first: dict[bytes, int] = {}
    expected = []
    for i, text, *_ in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for p in range(len(data) - 49):
            if first.setdefault(data[p : p + 50], i) < i:
                gone[p : p + 50] = b"\1" * 50
        kept = bytes(c for c, x in zip(data, gone, strict=True) if not x)
        expected.append((i, len(data), sum(gone), len(re.findall(b"\1+", bytes(gone))), hashlib.sha256(kept).hexdigest()))
    assert sorted(map(tuple, suffixes.without_repeats(docs).collect())) == sorted(expected)


def test_single_strings_are_compared_where_their_runs_are(docs, monkeypatch):
    """Text of whole runs is moved between tasks, never a row for each single string."""
    plans = []
    monkeypatch.setattr(suffixes, "stored", lambda step: plans.append(step._jdf.queryExecution().executedPlan().toString()) or stored(step))
    suffixes.without_repeats(docs)
    above = plans[1].split("Generate explode")[0]
    assert "Window" in above and "Exchange" not in above


def test_shared_lines_keep_their_first_place(docs, rows):
    found = paragraphs.repeated_passages(docs).collect()
    texts = {i: t for i, t, *_ in rows}
    line = texts[10].split("\n")[1]
    shared = {r.doc_id for r in found if r.kept_doc_id == 10 and line in texts[r.doc_id][r.start : r.stop]}
    assert shared == set(range(11, 16))


def test_passages_are_found_wherever_line_ends_fall(spark):
    # Invented texts: passages of 60 words or more, wrapped anew or inside longer paragraphs, against all shared runs of 50 words.
    rng = random.Random(4)
    wrap = lambda text, n: "\n".join(" ".join(text.split()[i : i + n]) for i in range(0, len(text.split()), n))
    texts = [words(rng, rng.randint(30, 300)) for _ in range(60)]
    for i in range(0, 60, 3):
        passage = words(rng, rng.randint(60, 160))
        texts[i] = wrap(f"{texts[i]} {passage} {words(rng, 30)}", 15)
        texts[i + 1] = f"{words(rng, 50)} {passage.upper()} {texts[i + 1]} é"
    table = [(i, t) for i, t in enumerate(texts)] + [(59, texts[59]), (None, None), (70, ""), (71, " \n")]
    first: dict[tuple, int] = {}
    expected = set()
    for i, text in enumerate(texts):
        w = text.lower().split()
        for run in zip(*(w[k:] for k in range(50)), strict=False):
            if first.setdefault(run, i) < i:
                expected.add((i, first[run]))
    found = paragraphs.repeated_passages(spark.createDataFrame(table, "doc_id long, text string")).collect()
    pairs = {(r.doc_id, r.kept_doc_id) for r in found}
    assert pairs <= expected and len(pairs) >= 0.9 * len(expected) == 18
    for r in found:
        passage = texts[r.doc_id][r.start : r.stop]
        assert len(passage.split()) == r.n_words >= 20
        runs = shingles(passage, 5)
        assert len(runs & shingles(texts[r.kept_doc_id], 5)) >= 0.8 * len(runs)


def test_only_repeated_pieces_are_sorted_out(spark, monkeypatch):
    """Pieces that occur once are not dealt out with their places. The texts are made up for the test."""
    words = lambda start: " ".join(f"word{i}" for i in range(start, start + 60))
    table = [(i, f"{words(1000 * i)} {words(10 ** 6)}" if i < 2 else words(1000 * i)) for i in range(20)]
    steps = []
    monkeypatch.setattr(paragraphs, "stored", lambda step: steps.append(stored(step)) or steps[-1])
    found = paragraphs.repeated_passages(spark.createDataFrame(table, "doc_id long, text string")).collect()
    assert [(r.doc_id, r.kept_doc_id) for r in found] == [(1, 0)]
    signed, repeated = (step.count() for step in steps)
    assert 0 < repeated < signed / 4


def test_quality_ledger(docs, rows):
    rules = quality.default_rules()
    ledger = quality.add_failures(quality.measure(docs), rules)
    by_id = {r.doc_id: r for r in ledger.collect()}
    assert all(by_id[i].n_words == len((t or "").encode().split()) for i, t, *_ in rows)
    assert by_id[9].word_chars == 3000 and by_id[5].failures == by_id[6].failures == 1
    for row in quality.ablation(ledger, quality.POLICIES, rules).where("rule = 'few_words'").collect():
        assert row.n_failed == sum(len((t or "").split()) < 50 for _, t, *_ in rows)
    kept = quality.keep_passing(docs, quality.POLICIES[-1])
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} >= {0, 1, 10}


def test_benchmark_passages_are_found_in_parts_as_at_once(spark, docs, rows):
    sixty = rows[0][1].split()
    items = [(1, " ".join(sixty[20:35])), (2, "one"), (3, None), (4, "no such words here"), (4, "no such words here"), (None, " ".join(sixty[50:61]))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    once = {r.doc_id: r for r in contamination.find_passages(docs, benchmark).collect()}
    parts = {r.doc_id: r for r in contamination.find_passages(docs, benchmark, part_bytes=60).collect()}
    assert once == parts
    assert [tuple(s) for s in once[0].spans] == [(20, 35), (50, 61)] and once[0]["items"] == ["", "1"] and once[0].longest == 15
    assert once[8]["items"] == ["2"] and not once[5].spans and not once[7].spans
    assert {r.doc_id for r in contamination.without_passages(docs, benchmark).collect()} == {i for i, r in once.items() if not r.spans}


def test_longest_match_may_begin_inside_that_of_another_item():
    part = contamination.TestPart.of(["1", "2"], pa.array(["x s t", "s t u v"]), 2)
    words, offsets = contamination._words(*tb.buffers(pa.array(["x s t u v"])))
    assert contamination.search_shard(words, offsets, part)[0][0] == 4


def test_mix_keeps_every_row_and_stays_within_a_block(spark):
    table = spark.range(3000).select(F.col("id").alias("doc_id"), F.expr("if(id % 10 < 7, 'big', if(id % 10 < 9, 'mid', null))").alias("source"))
    weights = {"big": 0.5, "mid": 0.3, "": 0.2}
    found = mixing.in_order(mixing.mix(table, weights, block_size=1, period=10)).collect()
    assert sorted(r.doc_id for r in found) == list(range(3000))
    served = dict.fromkeys(weights, 0)
    for n, row in enumerate((r for r in found if r.mix_phase == 0), 1):
        served[row.source or ""] += 1
        assert all(abs(served[s] - w * n) < 1 for s, w in weights.items())
    assert mixing.mix(table.limit(0)).count() == 0


def test_archives_return_what_was_written(spark, tmp_path):
    pages_table = spark.createDataFrame(
        [(1, "http://a/\r\nx", "<p>WARC/1.1\r\n\r\nß</p>"), (2, None, "same"), (5, "u", "same"), (3, "u", "same"), (4, "u", None), (None, "u", "x")],
        "page_id long, url string, html string",
    )
    warc.write_archives(pages_table, str(tmp_path / "a"))
    found = warc.captures(warc.read_records(spark, str(tmp_path / "a")))
    got = {
        r.page_id: (r.type, r.payload_bytes, r.refers_to, bytes(r.payload).decode())
        for r in found.select(warc.page_id("metadata").alias("page_id"), "response.*", warc.page_id("refers_to").alias("refers_to")).collect()
    }
    assert got == {
        1: ("response", 21, None, "<p>WARC/1.1\r\n\r\nß</p>"), 2: ("revisit", 4, 5, ""), 3: ("revisit", 4, 5, ""), 5: ("response", 4, None, "same"),
        4: ("response", 0, None, ""), None: ("response", 1, None, "x"),
    }


def test_personal_data(spark):
    # Invented addresses and numbers.
    text = "Ask jo.do@mail.example.org or +1 (555) 010-2030 é 10.0.0.256 and 192.168.0.12, card 4111 1111 1111 1111."
    assert [(k, text[a:b]) for k, a, b in pii.pattern_spans(text)] == [
        ("email", "jo.do@mail.example.org"), ("phone", "+1 (555) 010-2030"), ("ip", "192.168.0.12"), ("card", "4111 1111 1111 1111"),
    ]
    params = pii.train()
    rng = random.Random(99)
    held_out = [pii.example(rng) for _ in range(300)]
    found = pii.model_spans(params, [t for t, _ in held_out])
    right = sum(len(set(a) & set(b)) for a, (_, b) in zip(found, held_out, strict=True))
    assert right >= 0.85 * sum(len(b) for _, b in held_out) and right >= 0.85 * sum(map(len, found))
    table = spark.createDataFrame([(1, text, 0), (2, None, 7), (3, "", 0), (4, "plain words", 11)], "doc_id long, text string, n_chars long")
    masked = {r.doc_id: r for r in pii.mask(table, params=params).collect()}
    assert masked[1].text.startswith("Ask <EMAIL> or <PHONE> é ") and masked[1].n_chars == len(masked[1].text)
    assert (masked[2].text, masked[3].text, masked[4].text) == (None, "", "plain words")


def test_personal_data_without_digits(spark):
    # Invented addresses and a made-up password.
    texts = ["please write to jane (at) example.com about the lower meadow", "then log in with password=correcthorse and close the window"]
    found = pii.find(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), params=pii.train()).collect()
    assert {r.doc_id: [(s.kind, texts[r.doc_id][s.start : s.stop]) for s in r.spans] for r in found} == {
        0: [("email", "jane (at) example.com")], 1: [("secret", "password=correcthorse")],
    }


def test_page_texts(spark):
    params = pages.train()
    rng = random.Random(77)
    exact = 0
    for _ in range(100):
        page, roles = pages.invented_page(rng)
        blocks = pages.blocks(page)
        exact += pages.main_texts(params, [page])[0] == "\n".join(t for (_, t), yes in zip(blocks, roles, strict=True) if yes)
    assert exact >= 95
    page = "<nav><a href=x>Home</a></nav><article><h1>A &lt;b&gt;</h1><p>one<br>two &amp; <b>three<p>four</article><footer>(c)</footer>"
    table = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "u", "")], "page_id long, url string, html string")
    assert {r.page_id: r.text for r in pages.extract(table, params=params).collect()} == {1: "A <b>\none two & three\nfour", 2: "", 3: ""}


def test_text_scores(docs, rows):
    found = lm.score_texts(docs, F.col("doc_id") % 7 != 2).collect()
    assert len(found) == len(rows) and all(r.score < 0 and r.base_score < 0 for r in found)
    assert {r.train_tokens for r in found} == {sum(len((t or "").encode().split()) + 1 for i, t, *_ in rows if i % 7 != 2)}


def test_words_are_counted_block_by_block(monkeypatch):
    with open(lm.default_tokenizer(), encoding="utf-8") as file:
        subwords = lm.Subwords(file.read())
    texts = pa.array(["One two two", None, "two three", ""])

    def counts():
        found, parts = Counter(), list(lm.text_counts(texts, subwords))
        for row in pa.Table.from_batches(parts).to_pylist():
            found[row["pair"], row["item"]] += row["n"]
        return len(parts), found

    whole, total = counts()
    monkeypatch.setattr(lm, "WORD_BLOCK", 11)
    assert (whole, counts()) == (2, (4, total))
    assert sum(n for (pair, _), n in total.items() if not pair) == 5 + 4


def test_words_are_hashed_in_parts(monkeypatch):
    """Sums cover a part of a block at a time; a word longer than a part stays whole."""
    text = np.frombuffer(b"One two  three " + b"x" * 50 + b" two", np.uint8)
    lower, starts, ends, whole, _ = lm._words(text, np.array([0, len(text)]))
    spans, sums = [], tb.prefix_sums
    monkeypatch.setattr(tb, "BLOCK_BYTES", 16)
    monkeypatch.setattr(tb, "prefix_sums", lambda data: spans.append(len(data)) or sums(data))
    assert lm._words(text, np.array([0, len(text)]))[3].tolist() == whole.tolist()
    assert whole[1] == whole[-1] and len(spans) > 1


def test_rare_pairs_count_as_much_as_frequent_ones(docs, monkeypatch):
    scores = lambda: {r.doc_id: r.score for r in lm.score_texts(docs, F.col("doc_id") % 7 != 2).collect()}
    sent = scores()
    monkeypatch.setattr(lm, "FREQUENT_PAIR", 1 / 20)
    assert scores() == pytest.approx(sent, rel=1e-6)


def test_attention_model_is_fitted_on_every_training_document(docs, rows, monkeypatch):
    monkeypatch.setattr(lm, "PART_IDS", 3000)
    trained, average = [], lm.fit

    def fit(model, learned, *rest):
        before = model.params["id"].copy()
        average(model, learned, *rest)
        trained.append((model.params["id"] != before).any(axis=1))

    monkeypatch.setattr(lm, "fit", fit)
    assert all(r.score < 0 for r in lm.score_texts(docs, F.lit(True)).collect())
    with open(lm.default_tokenizer(), encoding="utf-8") as file:
        subwords = lm.Subwords(file.read())
    ids = lm.sequence(pa.array([t for _, t, *_ in rows]), subwords)
    assert len(ids) > 3 * 3000 and trained[0][np.unique(ids)].all()


def test_empty_tables(docs):
    none = docs.limit(0)
    assert ngram_join.similar_groups(none).count() == 0
    assert suffixes.without_repeats(none).count() == 0
    assert paragraphs.repeated_passages(none).count() == 0
    assert quality.measure(none).count() == 0
