import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from fleetlens.llm import fill_middle

TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def rearranged(doc_id, text):
    """The same transformation from the list of all tokens."""
    tokens = TOKEN.findall(text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    a, b = sorted((h[0] % (len(tokens) + 1), h[1] % (len(tokens) + 1)))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return len(tokens), "plain", None, None, text
    prefix, middle, suffix = ("".join(part) for part in (tokens[:a], tokens[a:b], tokens[b:]))
    if h[3] % 100 < 80:
        return len(tokens), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(tokens), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def made_up_texts(rng, count):
    """Random runs of words, white space of all kinds, markers and their halves."""
    parts = ["word", "x", "é", "😀", "日本語", " ", " ", "  ", "\n", "\t\r\n", "\x0b", "\x1c", "<", "<P", "<S>", "S>", "\x00"]
    return ["".join(rng.choice(parts) for _ in range(rng.choice([0, 1, 2, 5, 40, 2000]))) for _ in range(count)]


@pytest.fixture
def small_chunks(monkeypatch):
    monkeypatch.setattr(fill_middle, "BORDER_BITS", 3)
    monkeypatch.setattr(fill_middle, "MAX_CHUNK", 20)
    monkeypatch.setattr(fill_middle, "BLOCK", 64)
    monkeypatch.setattr(fill_middle, "MEMORY_CHARS", 500)


def test_cuts_by_chunks_equal_cuts_of_the_token_list(small_chunks):
    rng, counter = random.Random(1), fill_middle.TokenCounter()
    for text in made_up_texts(rng, 400):
        tokens = TOKEN.findall(text)
        for _ in range(5):
            a, b = rng.randrange(1 << 32), rng.randrange(1 << 32)
            low, high = sorted((a % (len(tokens) + 1), b % (len(tokens) + 1)))
            assert counter.cut(text, a, b) == (len(tokens), len("".join(tokens[:low])), len("".join(tokens[:high])))
    assert counter.held == sum(map(len, counter.known)) <= 500


def test_shared_passages_fall_into_the_same_chunks():
    rng = random.Random(2)
    passage = " ".join(f"{rng.choice('abcdefgh')}{rng.randrange(1000)}" for _ in range(20_000))
    chunks = []
    for before in ("", "one other beginning " * 77):
        text = before + passage
        starts = fill_middle.chunk_starts(text)
        assert starts == sorted(set(starts)) and starts[0] == 0 and starts[-1] == len(text)
        chunks.append({text[a:b] for a, b in zip(starts, starts[1:])})
    assert len(chunks[0] & chunks[1]) >= len(chunks[0]) - 2 > 50


def test_output_equals_the_brute_force_and_gives_the_text_back(spark, odd_docs, no_docs):
    rows = list(enumerate(made_up_texts(random.Random(3), 300)))
    docs = spark.createDataFrame(rows, "doc_id long, text string").union(odd_docs.select("doc_id", "text"))
    found = fill_middle.fill_in_middle(docs).withColumn("restored", fill_middle.restore(F.col("output"), F.col("form"))).collect()
    assert len(found) == 309 and {r.form for r in found} == {"plain", "psm", "spm"}
    for r in found:
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == rearranged(r.doc_id, r.text or "")
        assert r.restored == (r.text or "")
    assert fill_middle.fill_in_middle(no_docs).count() == 0


def test_columns_named_like_results_are_replaced(spark):
    docs = spark.createDataFrame([(7, "a b c", "old", "x")], "doc_id long, text string, form string, start string")
    row = fill_middle.fill_in_middle(docs, fim_percent=100, spm_percent=0).first()
    assert row.form == "psm" and row.start == "x" and row.n == 3


def test_every_document_is_restored(spark, data_dir):
    found = fill_middle.document_infills(spark, f"{data_dir}/sf0.001")
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    rows = found.join(docs, "doc_id").collect()
    assert len(rows) == docs.count()
    for r in rows:
        n, form, prefix, middle, output = rearranged(r.doc_id, r.text or "")
        assert (r.n, r.form, r.prefix_chars, r.middle_chars) == (n, form, prefix, middle)
        assert r.output_sha256 == hashlib.sha256(output.encode()).hexdigest()
        assert r.restored_sha256 == hashlib.sha256((r.text or "").encode()).hexdigest()
