import time

import pytest

from fleetlens.llm.main_text import extract_main_text, main_text


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<a " * 350_000, None),
        ('<a "' * 250_000, None),
        ("<div>x, y" * 20_000, "x, y"),
        ("<b>x" * 20_000 + "</i>" * 20_000, "x"),
    ],
)
def test_time_grows_with_the_page_alone(page, text):
    # Pages made up to be slow: brackets without an end, and deeply nested elements.
    began = time.perf_counter()
    found = main_text(page)
    assert time.perf_counter() - began < 10
    assert text is None or text in found


def test_brackets_without_an_end_stay_text():
    assert main_text("<p>One, two.</p><p>If a <b and c, then so.</p>") == "One, two. If a"
    assert main_text("<p>If a <b and c, then so.") == "If a <b and c, then so."


def test_odd_pages_keep_their_rows_and_columns(spark):
    long = "<p>" + "A sentence, with words. " * 50_000 + "</p>"
    rows = [(1, None, "x"), (2, "", "x"), (3, long, "x"), (4, "<p>Same.</p>", "x"), (4, "<p>Same.</p>", "x"), (None, "<p>No id.</p>", None)]
    found = extract_main_text(spark.createDataFrame(rows, "page_id long, html string, text string")).collect()
    assert sorted((r.page_id or 0, len(r.text)) for r in found) == [(0, 6), (1, 0), (2, 0), (3, 1_199_999), (4, 5), (4, 5)]
    assert extract_main_text(spark.createDataFrame([], "page_id long, html string")).count() == 0
