import math
import random
import re
from collections import Counter
from statistics import median

from fleetlens.llm import quality_rules

CLASSES = ["ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", ".,", "!?;:'\"()-", "#*$%&|<>@^~_=+/\\{}[]`"]


def shares(counts):
    return [c / sum(counts) for c in counts]


def distance(p, q):
    """Jensen-Shannon distance of two lists of shares."""
    mean = [(a + b) / 2 for a, b in zip(p, q)]
    return math.sqrt(sum(x * math.log2(x / m) for own in (p, q) for x, m in zip(own, mean) if x) / 2)


def test_distances_and_verdicts_equal_plain_python(spark):
    rng = random.Random(1)
    # Two made-up languages with their own frequent words; the second is no natural one.
    frequent = {"en": "the of and to a in".split(), "xq": "zor qua mip tef lub dar".split()}
    rows = []
    for k in range(120):
        lang = rng.choice(list(frequent))
        common = rng.choices(frequent[lang], weights=[9, 8, 7, 6, 5, 4], k=60)
        words = [rng.choice(common) if rng.random() < 0.5 else f"w{'abcdefgh'[rng.randrange(8)]}{rng.choice('xyz') * rng.randrange(1, 9)}{rng.choice(['', '.', ','])}" for _ in range(80)]
        if k % 10 == 0:
            words = [w.upper() + "##" for w in words]
        rows.append((k, " ".join(words), lang))
    found = {r.doc_id: r for r in quality_rules.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}

    histograms = {}
    for lang in frequent:
        own = [(k, text) for k, text, its in rows if its == lang]
        top = [w for w, _ in Counter(w for _, text in own for w in text.split()).most_common(6)]
        assert set(top) == set(frequent[lang])
        for k, text in own:
            chars = [sum(c in cls for c in text) for cls in CLASSES]
            words = [text.split().count(w) for w in top]
            histograms[k] = lang, shares([*chars, len(text) - sum(chars)]), shares([*words, len(text.split()) - sum(words)])
    for k, (lang, *own) in histograms.items():
        same = [h for h in histograms.values() if h[0] == lang]
        # Of an even number of documents the lower middle one is usual; it needn't add up to one.
        usual = [shares([sorted(h[part][i] for h in same)[(len(same) - 1) // 2] for i in range(len(own[part - 1]))]) for part in (1, 2)]
        expected = [distance(a, b) for a, b in zip(own, usual)]
        assert abs(found[k].char_distance - expected[0]) < 1e-9 and abs(found[k].word_distance - expected[1]) < 1e-9
        assert found[k].kept == (expected[0] <= quality_rules.MAX_CHAR_DISTANCE and expected[1] <= quality_rules.MAX_WORD_DISTANCE and not found[k].base_failed)
    assert {r.kept for k, r in found.items() if k % 10 == 0} == {False} and median(r.kept for k, r in found.items() if k % 10) == 1


def test_columns_named_like_results_are_replaced(spark, odd_docs, no_docs):
    docs = odd_docs.withColumnRenamed("score", "kept")
    rows = quality_rules.judge(docs).collect()
    assert len(rows) == 9 and {type(r.kept) for r in rows} == {bool} and quality_rules.judge(no_docs).count() == 0
    assert all(r.n_words == len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) for r in rows)
