import random
import time

import numpy as np

from fleetlens.llm import decontaminate, license_texts, licenses, passages

WORDS = [f"w{k}" for k in range(12)]


def smith_waterman(a, b):
    """Best local score of two word lists, cell by cell."""
    row, best = [0] * (len(b) + 1), 0
    for x in a:
        last, row = row, [0]
        for j, y in enumerate(b):
            row.append(max(0, last[j] + (passages.MATCH if x == y else -passages.MISS), last[j + 1] - passages.GAP, row[j] - passages.GAP))
        best = max(best, *row)
    return best


def test_the_aligner_finds_the_matches_of_a_plain_smith_waterman():
    rng = np.random.default_rng(1)
    size, pairs, band = 9, 200, 24
    a = rng.integers(1, 5, (size, pairs))
    # The copy lies within the band, with words changed, left out and put in.
    b = np.full((size + band, pairs), -2)
    for k in range(pairs):
        copy = [w if rng.random() > 0.15 else 9 for w in a[:, k] if rng.random() > 0.1]
        b[8 : 8 + len(copy), k] = copy
    found = passages.align(a, b)
    for k in range(pairs):
        score = smith_waterman(a[:, k].tolist(), b[:, k].tolist())
        steps = int(found.passage_end[k] - found.passage_start[k] + found.end[k] - found.start[k] + 2)
        # The score follows from the matched words and the length of the path through at most all other words.
        assert passages.MATCH * found.matches[k] - (steps - 2 * found.matches[k]) <= score <= passages.MATCH * found.matches[k]


def test_long_items_are_one_row_with_the_coverage_of_the_whole(spark):
    rng = random.Random(2)
    item = [f"{rng.choice('abcdefgh')}{rng.randrange(5000)}" for _ in range(500)]
    bench = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    docs = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(item[:210])), (3, " ".join(item[:400]))], "doc_id long, text string")
    assert sorted((r.doc_id, round(r.coverage, 2)) for r in decontaminate.find_leaks(docs, bench).collect()) == [(1, 1.0), (3, 0.8)]


def test_short_items_are_found_word_for_word(spark):
    bench = spark.createDataFrame([(1, "Paris"), (2, "to be or not"), (3, "be not"), (4, "...")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "They say: to be, or not to be."), (2, "to be or why not"), (3, "In Paris (Paris!)"), (4, "Parisian")], "doc_id long, text string")
    found = {(r.doc_id, r.item_id): docs.where(f"doc_id = {r.doc_id}").first().text[r.start : r.end] for r in decontaminate.find_leaks(docs, bench).collect()}
    assert found == {(1, 2): "to be, or not", (3, 1): "Paris"}


def test_a_common_beginning_of_all_items_costs_nothing():
    rng = random.Random(3)
    own = [[f"{rng.choice('abcdefgh')}{rng.randrange(9000)}" for _ in range(20)] for _ in range(5_000)]
    start = "answer the following question with one word".split()
    texts = [" ".join([*start, *(rng.choice(WORDS) for _ in range(50))]) for _ in range(20)] + [" ".join([*start, *own[7]])]
    seconds = []
    for items in (own, [start + words for words in own]):
        index = decontaminate.ItemIndex(items)
        began = time.perf_counter()
        found = index.find(texts)
        seconds.append(time.perf_counter() - began)
        assert [(text, item) for text, item, *_ in found] == [(20, 7)]
    assert seconds[1] < 20 * seconds[0] + 0.1


def test_every_place_of_a_licence_is_reported(spark):
    notice = "Released under the MIT License"
    many = ". Other words stand between them. ".join([notice] * 50)
    terms = dict(license_texts.LICENSE_TERMS)["Apache-2.0"]
    docs = spark.createDataFrame([(1, many), (2, f"{terms}\n{'some prose ' * 40}\n{terms}")], "doc_id long, text string")
    found = licenses.find_licenses(docs).orderBy("doc_id", "start").collect()
    assert [r.matched for r in found if r.doc_id == 1] == [notice] * 50
    assert [(r.license, r.form) for r in found if r.doc_id == 2] == [("Apache-2.0", "terms")] * 2
    assert all(a.end <= b.start for a, b in zip(found, found[1:]) if a.doc_id == b.doc_id)
