import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F

from fleetlens.llm import decontaminate, license_texts, licenses, line_quality, line_templates, main_text, pieces, quality_rules, shards, simhash, toxicity

WORDS = "river stone lamp green walks over under seven bright paper table cloud music winter garden simple".split()


def prose(rng, size=60):
    return " ".join(rng.choice(WORDS) for _ in range(size))


def test_toxicity_learns_words_and_their_misspellings():
    # Made-up insults stand for toxic words.
    rng = random.Random(1)
    clean = [prose(rng) for _ in range(300)]
    toxic = [f"{prose(rng, 30)} {rng.choice(['blorkface', 'snizzwit'])} {prose(rng, 30)}" for _ in range(300)]
    model = toxicity.train(clean + toxic, [0] * 300 + [1] * 300, 0.5)
    assert (model.score([prose(rng) for _ in range(50)]) < 0.5).mean() > 0.9
    assert (model.score([f"{prose(rng, 30)} blorkfaace {prose(rng, 30)}" for _ in range(50)]) > 0.5).mean() > 0.9


def test_toxicity_scores_every_odd_row(odd_docs, no_docs):
    model = toxicity.train([], [], 0.1)
    scores = [r.score for r in toxicity.score_toxicity(odd_docs, model).collect()]
    assert len(scores) == 9 and all(abs(s - 0.1) < 1e-6 for s in scores)
    assert toxicity.score_toxicity(no_docs, model).count() == 0


def test_marginals_equal_sums_over_all_labellings():
    rng = np.random.default_rng(2)
    good, moves, count = rng.normal(size=4), rng.normal(size=(2, 2)), np.array([1, 3])
    found, _ = line_quality.marginals(good, moves, count)
    weights = {}
    for a in range(8):
        labels = [a >> k & 1 for k in range(3)]
        weights[tuple(labels)] = np.exp(sum(g * x for g, x in zip(good[1:], labels)) + moves[labels[0], labels[1]] + moves[labels[1], labels[2]])
    for k in range(3):
        share = sum(w for x, w in weights.items() if x[k]) / sum(weights.values())
        assert abs(share - found[1 + k]) < 1e-9
    assert abs(found[0] - 1 / (1 + np.exp(-good[0]))) < 1e-9


def test_line_quality_tells_noise_from_prose(odd_docs):
    rng = random.Random(3)
    good = ["\n".join(prose(rng, 12).capitalize() + "." for _ in range(4)) for _ in range(200)]
    bad = [re.sub(r"(\w+)", r"\1###", text) for text in good]
    model = line_quality.train(good[:150] + bad[:150], [1] * 150 + [0] * 150, 0.5)
    assert (model.score(good[150:]) > 0.5).all() and (model.score(bad[150:]) < 0.5).all()
    assert line_quality.score_quality(odd_docs, model).where("score between 0 and 1").count() == 9


def test_line_features_do_not_depend_on_the_text_before():
    texts = ["Same line.", "Same line.", "", "", "One\nSame line.\nSame line.", "Same line.\nTwo"]
    together, _, _ = line_quality.line_features(texts)
    assert (together == np.vstack([line_quality.line_features([text])[0] for text in texts])).all()


def test_shards_balance_bytes_with_gapless_slots_and_a_hot_text(spark):
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "same text").otherwise(F.repeat(F.lit("ab"), (F.col("id") % 50).cast("int"))).alias("text"))
    rows = shards.shard_documents(docs, 4).collect()
    size, slots = Counter(), {}
    for r in rows:
        size[r["size"], r.shard] += 0
        slots.setdefault(r.shard, []).append(r.slot)
    total = {k: sum(r["size"] for r in rows if r.shard == k) for k in slots}
    assert len(rows) == 6000 and max(total.values()) - min(total.values()) < 0.02 * sum(total.values())
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())


def test_groups_of_equal_texts_are_cut_only_if_large(spark):
    rng = random.Random(10)
    sizes = [rng.choice([1, 2, 3, 10, 40]) for _ in range(400)] + [900, 2500]
    rows = [(k, f"text {group} " * 5) for k, group in enumerate(g for g, size in enumerate(sizes) for _ in range(size))]
    found = shards.shard_documents(spark.createDataFrame(rows, "doc_id long, text string"), 8).collect()
    places, held = {}, Counter()
    for r in found:
        places.setdefault(r.text, set()).add(r.shard)
        held[r.text] += r["size"]
    full = sum(held.values()) / 8
    cut = {text for text, own in places.items() if len(own) > 1}
    assert {f"text {g} " * 5 for g in (401,)} <= cut
    assert all(held[text] > 2 * shards.GROUP_TOLERANCE * full for text in cut)
    by_shard = Counter()
    for r in found:
        by_shard[r.shard] += r["size"]
    assert max(abs(x - full) for x in by_shard.values()) <= 2 * shards.GROUP_TOLERANCE * full


def test_shards_take_odd_rows(odd_docs, no_docs):
    rows = shards.shard_documents(odd_docs, 3).collect()
    assert len(rows) == 9 and {r["size"] for r in rows if r.text is None} == {1}
    assert shards.shard_documents(no_docs, 3).count() == 0


def brute_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    covered = {j for i, w in enumerate(windows) if often[w] > 1 for j in range(i, i + 5)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)


def test_rule_counts_equal_brute_force(spark, odd_docs, no_docs):
    rng = random.Random(4)
    texts = ["".join(rng.choice("aab #|\n\t\v é😀") for _ in range(rng.randrange(120))) for _ in range(200)]
    docs = spark.createDataFrame([(i, t, "en", "") for i, t in enumerate(texts)], odd_docs.schema).union(odd_docs)
    for r in quality_rules.judge(docs).collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == brute_counts(r.text)
    assert quality_rules.judge(no_docs).count() == 0


def test_recurring_templates_stay_in_their_first_document(spark, odd_docs, no_docs):
    rows = [
        (1, "Printed on page 3 of the old book\nOnly the first text has this line"), (2, "Printed on page 14 of the old book\nof"),
        (3, "Visit our new shop in Oslo today please my friends\nof"), (4, "Visit our new shop in Rome today please my friends\nof"),
        (5, "Visit our new shop in Bonn today please my friends"), (6, "The train to the northern coast leaves at noon from here"),
        (7, "The train to the northern coast leaves at night from here"), (8, "All rights reserved"), (9, "All rights reserved\n\nNo"),
    ]
    kept = {r.doc_id: r.text for r in line_templates.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    # Three shops show that the town is a field; two trains may be two trains.
    assert kept == {1: rows[0][1], 2: "of", 3: rows[2][1][:-3], 4: "", 5: "", 6: rows[5][1], 7: rows[6][1], 8: rows[7][1], 9: "\nNo"}
    odd = line_templates.drop_recurring_lines(odd_docs).collect()
    assert len(odd) == 9 and {r.dropped_lines for r in odd if r.doc_id == 5} == {1} and {r.dropped_lines for r in odd if r.doc_id == 4} == {0}
    assert line_templates.drop_recurring_lines(no_docs).count() == 0


def test_lines_recur_only_if_enough_words_are_the_same(spark):
    pairs = [
        ("12 7 3.5 88 19 4", "13 9 2.5 71 20 6", False),
        ("1 2 3 5 8 13 21", "1 2 3 5 8 13 21", True),
        ("| Oslo | 12 | 7 | 3.5 | 88 | 19 |", "| Oslo | 12 | 7 | 3.5 | 90 | 21 |", False),
        ("He was born in Oslo", "He was born in Rome", False),
        ("They all live in Bergen", "They all live in Bergen", True),
        ("All rights reserved by the publisher 2019", "All rights reserved by the publisher 2021", True),
    ]
    rows = [(2 * k + j, pair[j]) for k, pair in enumerate(pairs) for j in (0, 1)]
    kept = {r.doc_id: r.text for r in line_templates.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert kept == {i: "" if i % 2 and pairs[i // 2][2] else text for i, text in rows}


def test_leaks_are_found_when_edited_and_clean_texts_left_alone(spark, odd_docs, no_docs):
    rng = random.Random(5)
    item = [f"w{k}" for k in range(30)]
    edited = [w for k, w in enumerate(item) if k % 9] + ["extra"]
    docs = spark.createDataFrame([(1, f"{prose(rng)} {' '.join(item)}."), (2, f"{' '.join(edited)} {prose(rng)}"), (3, prose(rng, 300))], "doc_id long, text string")
    bench = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "too short"), (7, " ".join(item))], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in decontaminate.find_leaks(docs, bench).collect()}
    assert set(found) == {(1, 7), (2, 7)} and found[1, 7].coverage == 1 and 0.8 < found[2, 7].coverage < 1
    text = docs.first().text
    assert text[found[1, 7].start : found[1, 7].end] == " ".join(item)
    assert [r.doc_id for r in decontaminate.drop_leaks(docs, bench).collect()] == [3]
    assert decontaminate.find_leaks(odd_docs, bench).count() == decontaminate.find_leaks(no_docs, bench).count() == 0
    assert decontaminate.find_leaks(docs, bench.limit(0)).count() == 0


@pytest.mark.parametrize("others", [0, 1, 5])
def test_copies_with_every_fifth_word_changed_are_found_beside_exact_ones(spark, others):
    item = [f"w{k}" for k in range(40)]
    edited = [w if k % 5 else f"other{k}" for k, w in enumerate(item)]
    docs = spark.createDataFrame([(0, " ".join(edited)), *((k, " ".join(item)) for k in range(1, others + 1))], "doc_id long, text string")
    bench = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    assert {r.doc_id for r in decontaminate.find_leaks(docs, bench).collect()} == set(range(others + 1))


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (None, ""), ("", ""), ("plain text", "plain text"), ("<p>a<br>b</p>", "a b"),
        (
            '<body><nav><a href="/">Home</a></nav><div class="ad">Buy, now, here.</div><article><h1>T &amp; U</h1><p><b>One, wor<i>d</i>.<br><p>Two.</p>'
            '<form>Name</form></article><div id="comments"><p>First, reader, comment.</p></div><footer>x</footer>',
            "T & U One, word. Two.",
        ),
    ],
)
def test_main_text_of_pages(page, text):
    assert main_text.main_text(page) == text


@pytest.mark.parametrize(
    ("start", "end"),
    [
        ('<div class="content has-sidebar">', "</div>"), ('<div class="page no-banner"><article>', "</article></div>"),
        ('<form id="aspnetForm"><div>', "</div></form>"), ('<div class="search widget"><main>', "</main></div>"), ('<div class="notice">', "</div>"),
    ],
)
def test_wrappers_with_a_telling_word_keep_their_article(start, end):
    # The page and its comment are made up for the test.
    text = " ".join(f"<p>Paragraph {k}, with a few words, stands here.</p>" for k in range(4))
    page = f'<body><div class="ad">Buy, now.</div>{start}{text}<div class="sidebar">Other, news.</div>{end}<div class="comments"><article class="comment">No, never.</article></div>'
    assert main_text.main_text(page) == re.sub("<.*?>", "", text)


@pytest.mark.parametrize("tag", ["article", "main", "div"])
@pytest.mark.parametrize("paragraphs", [3, 40])
def test_titles_and_short_sections_stay_however_long_the_text(tag, paragraphs):
    text = "".join(f"<p>Paragraph {k}, with a few words, and some more, stands here.</p> " for k in range(paragraphs))
    parts = ["<h1>Title</h1> ", f"<div>{text}</div> ", "<ul><li>One</li> <li>Two</li></ul> ", "<blockquote>Said so</blockquote> ", "<div>Short end</div>"]
    page = f'<body><ul><li><a href="/">Home</a></li></ul><{tag}>{"".join(parts)}</{tag}></body>'
    assert main_text.main_text(page) == " ".join(re.sub("<.*?>", "", "".join(parts)).split())


def test_long_comments_do_not_replace_the_article():
    # The comments are made up for the test.
    comments = "".join(f'<article class="comment"><p>Comment {k}, by a reader.</p></article>' for k in range(12))
    assert main_text.main_text(f'<div><p>The text, in short.</p><p>It ends here, too.</p></div><div id="comments">{comments}</div>') == "The text, in short. It ends here, too."


def test_fingerprints_equal_a_bitwise_majority(odd_docs):
    rng = random.Random(11)
    for text in ["", " \n", "One", "one TWO", "É a b", *(prose(rng, rng.randrange(1, 60)).title() for _ in range(50))]:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash.simhash(text) & (1 << 64) - 1 == bits


def test_long_units_leave_the_memory_bounded(monkeypatch):
    monkeypatch.setattr(pieces, "MEMORY_CHARS", 10_000)
    encoder = pieces.Encoder(pieces.PieceModel(os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE)))
    for k in range(20):
        encoder.encode([f"{k}" * 6_000])
        assert sum(map(len, encoder.known)) <= 10_000 + 12_001


def test_components_equal_brute_force_with_a_cloud_of_near_copies(spark, odd_docs, no_docs):
    rng = random.Random(6)
    centre = rng.getrandbits(64)
    prints = {centre ^ (1 << rng.randrange(24)) ^ (1 << rng.randrange(24)) for _ in range(150)} | {rng.getrandbits(64) for _ in range(50)}
    signed = sorted(p - (1 << 64) if p >> 63 else p for p in prints)
    links = simhash.link_fingerprints(spark.createDataFrame([(p,) for p in signed], "fp long"))
    found = {r.node: r.root for r in simhash.connected_components(links).collect()}
    group = {p: {p} for p in signed}
    for a in signed:
        for b in signed:
            if bin((a ^ b) & (2**64 - 1)).count("1") <= 2 and group[a] is not group[b]:
                group[a] |= group[b]
                for c in group[b]:
                    group[c] = group[a]
    assert all(found.get(p, p) == min(group[p]) for p in signed)
    rows = {r.doc_id: r.component_id for r in simhash.near_duplicates(odd_docs).collect()}
    assert rows[1] == rows[2] == rows[3] == 1 and rows[4] == 4 and rows[None] == 4
    assert simhash.near_duplicates(no_docs).count() == 0


def test_licences_are_found_once_with_their_place(spark, odd_docs, no_docs):
    docs = spark.createDataFrame([(1, "Some prose. Released under the MIT License. More prose."), (2, "the licence of the work is under the table")], "doc_id long, text string")
    found = licenses.find_licenses(docs).collect()
    assert [(r.doc_id, r.license, r.form, r.coverage, r.matched) for r in found] == [(1, "MIT", "notice", 1.0, "Released under the MIT License")]
    assert licenses.find_licenses(odd_docs).count() == licenses.find_licenses(no_docs).count() == 0


def test_long_terms_and_gnu_headers_are_told_apart(spark):
    rng = random.Random(9)
    terms = dict(license_texts.LICENSE_TERMS)
    edited = " ".join(w for w in terms["Apache-2.0"].split() if rng.random() > 0.05)
    header = "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License for more details."
    cases = [*((text, [(name, "terms")]) for name, text in terms.items()), (edited, [("Apache-2.0", "terms")]), (header, [("GPL-2.0", "text")])]
    cases.append((terms["GPL-2.0"] + prose(rng) + terms["LGPL-2.1"], [("GPL-2.0", "terms"), ("LGPL-2.1", "terms")]))
    cases.append((terms["GPL-3.0"][:9000], []))
    found = {}
    for r in licenses.find_licenses(spark.createDataFrame([(k, text) for k, (text, _) in enumerate(cases)], "doc_id long, text string")).collect():
        found.setdefault(r.doc_id, []).append((r.license, r.form))
    assert [sorted(found.get(k, [])) for k in range(len(cases))] == [own for _, own in cases]


def test_pieces_equal_the_reference_encoder_and_give_the_text_back(odd_docs, no_docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE)
    expected = sentencepiece.SentencePieceProcessor(model_file=path)
    rng = random.Random(7)
    texts = ["", " ", "  a\n\n b ", "x" * 200, "日本 é😀\x00", *("".join(rng.choice("thein a\n.é") for _ in range(rng.randrange(150))) for _ in range(300))]
    ids, counts = pieces.Encoder(pieces.PieceModel(path)).encode(texts)
    assert [own.tolist() for own in np.split(ids, np.cumsum(counts)[:-1])] == [expected.encode(t) for t in texts]
    rows = pieces.add_pieces(odd_docs.where("doc_id != 6 or doc_id is null")).collect()
    assert all(r.decoded == r.text for r in rows) and [r.pieces for r in rows if r.doc_id in (1, 2)] == [None, []]
    assert pieces.add_pieces(no_docs).count() == 0


def test_pipeline_keeps_clean_documents_and_one_copy(spark, tmp_path):
    import corpus_pipeline

    rng = random.Random(8)
    clean = ["\n".join(" ".join(f"{rng.choice(WORDS)}{rng.choice('abcdefgh')}" for _ in range(14)) for _ in range(5)) for _ in range(12)]
    rows = [(i, t, "en", "s", len(t or "")) for i, t in enumerate([*clean, clean[0], "too short", None])]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, clean[3].split("\n")[2])], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = corpus_pipeline.run(spark, str(tmp_path)).collect()
    left = {r.doc_id for r in kept}
    assert left - {12} == set(range(12)) - {3} and all(r.round_trip for r in kept)
