import hashlib
import random
from collections import defaultdict

import duckdb
import pytest

from fleetlens.llm import exact_copies


def expected(rows):
    """For each text: the kept id, with nulls below all others, and the number of rows."""
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text or ""].append(doc_id)
    return {text: (max((i for i in ids if i is not None), default=None), len(ids)) for text, ids in groups.items()}


def test_copies_equal_a_brute_force_grouping(spark):
    rng = random.Random(4)
    start = "shared beginning " * 30
    # Texts that differ only after the compared beginning, in length alone, or in one letter.
    pool = [None, "", " ", "a", "b", "ab", "ba", start + "one", start + "two", start + "three", start, start.upper(), "é", "é", "日本"]
    rows = [(i, rng.choice(pool)) for i in range(400)] + [(1000 + i, "hot text") for i in range(300)] + [(2000 + i, f"single {i}") for i in range(200)]
    rng.shuffle(rows)
    found = exact_copies.mark_copies(spark.createDataFrame(rows, "doc_id long, text string").repartition(7)).collect()
    texts, groups = dict(rows), expected(rows)
    assert len(found) == len(rows)
    assert all((r.keep_id, r.group_size) == groups[texts[r.doc_id] or ""] and r.kept == (r.doc_id == r.keep_id) for r in found)


def test_one_row_stays_of_repeated_ids_and_of_rows_without_id(spark, odd_docs, no_docs):
    found = exact_copies.mark_copies(odd_docs).collect()
    line = [r for r in found if r.doc_id in (4, None)]
    assert {(r.keep_id, r.group_size) for r in line} == {(4, 3)} and sum(r.kept for r in line) == 1
    assert sum(r.kept for r in found) == len({r.text or "" for r in odd_docs.collect()})
    unnamed = spark.createDataFrame([(None, "x"), (None, "x")], "doc_id long, text string")
    assert sorted((r.keep_id, r.group_size, r.kept) for r in exact_copies.mark_copies(unnamed).collect()) == [(None, 2, False), (None, 2, True)]
    assert exact_copies.mark_copies(no_docs).count() == 0


def test_other_columns_come_along_and_results_replace_their_names(spark):
    docs = spark.createDataFrame([(1, "x", "old", 5), (2, "x", "old", 6)], "doc_id long, text string, kept string, count long")
    found = exact_copies.mark_copies(docs)
    assert found.columns == ["doc_id", "count", "keep_id", "group_size", "kept"]
    assert sorted((r["count"], r.kept) for r in found.collect()) == [(5, False), (6, True)]


@pytest.mark.parametrize("size", ["sf0.001"])
def test_document_groups_equal_their_sql(spark, data_dir, size):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM '{data_dir}/{size}/documents.parquet'")
    found = exact_copies.document_groups(spark, f"{data_dir}/{size}")
    assert sorted(map(tuple, found.collect())) == sorted(con.execute(exact_copies.DOCUMENT_GROUPS_SQL).fetchall())
    assert all(r.text_sha256 == hashlib.sha256((r.text or "").encode()).hexdigest() for r in found.join(spark.read.parquet(f"{data_dir}/{size}/documents.parquet"), "doc_id").collect())
