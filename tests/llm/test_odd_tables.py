"""Tables that already have columns named like results, and tables without rows."""

import random

import pytest
from pyspark.sql import functions as F

from fleetlens.llm import decontaminate, exact_copies, fill_middle, licenses, line_quality, line_templates, pieces, quality_rules, shards, simhash, toxicity

ITEM = "every word of this item leaks into one of the documents of the table"
OPERATORS = {
    "toxicity": lambda docs: toxicity.score_toxicity(docs, toxicity.train([], [], 0.1)),
    "pieces": pieces.add_pieces,
    "line quality": lambda docs: line_quality.score_quality(docs, line_quality.train(["a b c d", "# # #"] * 20, [1, 0] * 20, 0.5)),
    "shards": lambda docs: shards.shard_documents(docs, 3),
    "quality rules": quality_rules.judge,
    "recurring lines": line_templates.drop_recurring_lines,
    "leaks": lambda docs: decontaminate.find_leaks(docs, docs.sparkSession.createDataFrame([(7, ITEM)], "item_id long, text string")),
    "near copies": simhash.near_duplicates,
    "one near copy": simhash.keep_first,
    "licences": licenses.find_licenses,
    "infills": fill_middle.fill_in_middle,
    "exact copies": exact_copies.mark_copies,
}


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(12)
    words = "river stone lamp green walks over under seven bright paper".split()
    texts = [" ".join(rng.choice(words) for _ in range(20)) for _ in range(20)]
    texts += [texts[0], f"{texts[1]}\n{ITEM}", "Released under the MIT License\nAll rights reserved", "All rights reserved", None, ""]
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("lang", F.lit("en")).checkpoint()


@pytest.mark.parametrize("name", OPERATORS)
def test_results_do_not_depend_on_columns_of_the_same_names(docs, name):
    plain = OPERATORS[name](docs)
    results = [c for c in plain.columns if c not in docs.columns]
    clashing = OPERATORS[name](docs.withColumns({c: F.lit("old") for c in [*results, "size", "count", "id", "key", "root", "a", "b"]}))
    assert len(set(clashing.columns)) == len(clashing.columns)
    found = [sorted(map(repr, rows.select(plain.columns).collect())) for rows in (plain, clashing)]
    assert found[0] == found[1] and found[0]


def test_pipeline_takes_empty_tables(spark, tmp_path):
    import corpus_pipeline

    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.count() == 0 and {"doc_id", "text", "pieces"} <= set(result.columns)
