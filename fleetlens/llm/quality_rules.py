"""Quality rules: divergence of a text's histograms from its language's.

A text's characters fall in a few classes and its words are common words of
its language or others. Ordinary prose of a language has much the same
histograms everywhere; tables, shouting, symbol noise and lists don't. The
Jensen-Shannon distance to the language's histograms over all documents tells
them apart. Short texts have no reliable histogram and are judged by counts
alone. Everything runs as built-in expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.storage import stored

SYMBOLS = "#*$%&|<>"
WINDOW = 5

#: The most frequent words of each language, in its own documents, are the word histogram's bins.
COMMON_WORDS = 6
#: Words that the search for them counts at a time in each language.
COUNTED_WORDS = 10_000

#: Texts with fewer characters or words than this aren't compared with their language.
MIN_CHARS = 200
MIN_WORDS = 30
#: Distances (base-2 logarithms, 0 to 1) beyond which a text is rejected.
MAX_CHAR_DISTANCE = 0.2
MAX_WORD_DISTANCE = 0.3

#: More languages than this are joined without a broadcast; each takes about 200 bytes.
MAX_BROADCAST_LANGUAGES = 50_000


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once a row, however often ``body`` uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _without(text: Column, chars: str) -> Column:
    return F.translate(text, chars, "")


def repeated_window_words(words: Column) -> Column:
    """Words covered by windows of five words that the text holds twice or more.

    Windows are compared by 64-bit hashes. The work grows as n log n.
    """

    def chained(left: Column, right: Column) -> Column:
        return F.zip_with(left, right, lambda a, b: F.xxhash64(a, b))

    def count(found: Column) -> Column:
        """``found``: a hash for the window at each word."""
        placed = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def places(order: Column) -> Column:
            def twice(x: Column, i: Column) -> Column:
                return F.get(order, i - 1)["h"].eqNullSafe(x["h"]) | F.get(order, i + 1)["h"].eqNullSafe(x["h"])

            return F.sort_array(F.transform(F.filter(order, twice), lambda x: x["i"]))

        covered = F.aggregate(
            _let(placed, places),
            F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")),
            lambda a, i: F.struct((a["n"] + F.least(F.lit(WINDOW), i - a["last"])).alias("n"), i.alias("last")),
        )["n"]
        return F.when(F.size(F.array_distinct(found)) == F.size(found), F.lit(0)).otherwise(covered)

    size = F.size(words)
    windows = _let(
        chained(words, F.slice(words, 2, size)),
        lambda two: _let(chained(two, F.slice(two, 3, size)), lambda four: chained(four, F.slice(words, 5, size))),
    )
    # The last windows run over the end.
    return F.when(size > WINDOW, _let(F.slice(windows, 1, size - WINDOW + 1), count)).otherwise(F.lit(0))


def _pieces(text: Column) -> Column:
    """What lies between the white-space characters of a text: its words and empty strings."""
    return F.split(F.regexp_replace(text, r"[\x09-\x0D]", " "), " ")


def _marks(text: Column) -> Column:
    """The characters of a text that aren't lower-case letters, spaces or beyond ASCII."""
    return F.regexp_replace(text, r"[a-z \u0080-\uFFFF\n]+", "")


def _char_classes(text: Column, marks: Column) -> Column:
    """Characters of each class: capitals, digits, full stops and commas, other punctuation, symbols, the rest."""
    classes = ["ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", ".,", "!?;:'\"()-", SYMBOLS + "@^~_=+/\\{}[]`"]
    counts = [F.length(marks) - F.length(_without(marks, own)) for own in classes]
    rest = F.length(text) - F.length(marks) + F.length(_without(marks, "".join(classes)))
    return F.array(*(c.cast("double") for c in [*counts, rest]))


def common_words(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """``_lang`` and ``_common``: the most frequent words of each language, in order."""
    words = docs.select(F.coalesce(F.col(lang), F.lit("")).alias("_lang"), F.explode(_pieces(F.coalesce(F.col(text), F.lit("")))).alias("_word"))
    top = F.call_function("approx_top_k", F.col("_word"), F.lit(COMMON_WORDS), F.lit(COUNTED_WORDS))
    return words.where("_word != ''").groupBy("_lang").agg(F.transform(top, lambda x: x["item"]).alias("_common"))


def _word_bins(words: Column, common: Column) -> Column:
    """How often each common word occurs, then all other words."""
    counts = F.array(*((F.size(words) - F.size(F.array_remove(words, F.coalesce(F.get(common, F.lit(k)), F.lit(""))))).cast("double") for k in range(COMMON_WORDS)))
    return _let(counts, lambda own: F.concat(own, F.array(F.size(words) - F.aggregate(own, F.lit(0.0), lambda a, x: a + x))))


def _by_language(rows: DataFrame, languages: DataFrame) -> DataFrame:
    """Join with one row for each language; a join by key would put a common one in a single task."""
    known = languages.checkpoint()
    return rows.join(F.broadcast(known) if known.count() <= MAX_BROADCAST_LANGUAGES else known, "_lang", "left")


def jensen_shannon(counts: Column, reference: Column) -> Column:
    """Jensen-Shannon distance of two histograms, from 0 to 1; null if either is empty."""

    def total(x: Column) -> Column:
        return F.aggregate(x, F.lit(0.0), lambda a, v: a + v)

    def part(p: Column, m: Column) -> Column:
        return F.when(p > 0, p * F.log2(p / m)).otherwise(F.lit(0.0))

    def distance(sums: Column) -> Column:
        terms = F.zip_with(
            counts,
            reference,
            lambda a, b: part(a / sums["a"], (a / sums["a"] + b / sums["b"]) / 2) + part(b / sums["b"], (a / sums["a"] + b / sums["b"]) / 2),
        )
        return F.sqrt(F.greatest(total(terms) / 2, F.lit(0.0)))

    sums = F.struct(total(counts).alias("a"), total(reference).alias("b"))
    return F.when((total(counts) > 0) & (total(reference) > 0), _let(sums, distance))


def measure(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """Add what the rules go by: counts of words and repeats and the two histograms."""
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    words = F.col("_words")
    named = _by_language(docs.withColumn("_lang", F.coalesce(F.col(lang), F.lit(""))), common_words(docs, text, lang))
    return (
        named.withColumns({"_pieces": _pieces(whole), "_marks": _marks(whole)})
        .withColumn("_words", F.array_remove("_pieces", ""))
        .withColumns(
            {
                "n_words": F.size(words).cast("long"),
                "word_chars": (F.length(whole) - F.size("_pieces") + 1).cast("long"),
                "n_symbols": (F.length("_marks") - F.length(_without(F.col("_marks"), SYMBOLS))).cast("long"),
                "n_dup_lines": _let(lines, lambda own: F.size(own) - F.size(F.array_distinct(own))).cast("long"),
                "n_repeat_words": repeated_window_words(words).cast("long"),
                "_long": (F.length(whole) >= MIN_CHARS) & (F.size(words) >= MIN_WORDS),
                "_chars": _char_classes(whole, F.col("_marks")),
                "_bins": _word_bins(words, F.col("_common")),
            }
        )
        .drop("_pieces", "_marks", "_words", "_common")
    )


def language_histograms(measured: DataFrame) -> DataFrame:
    """The usual share of each class and word: medians over all documents of a language that are long enough."""

    def usual(counts: str, size: int) -> Column:
        total = F.aggregate(F.col(counts), F.lit(0.0), lambda a, x: a + x)
        return F.array(*(F.percentile_approx(F.get(counts, F.lit(k)) / total, 0.5) for k in range(size)))

    return measured.where("_long").groupBy("_lang").agg(
        usual("_chars", 6).alias("_usual_chars"), usual("_bins", 1 + COMMON_WORDS).alias("_usual_bins")
    )


def verdicts(measured: DataFrame) -> DataFrame:
    """Compare rows of ``measure`` with their language and add both distances, ``base_failed`` and ``kept``."""
    judged = _by_language(measured, language_histograms(measured)).withColumns(
        {
            "char_distance": F.when(F.col("_long"), jensen_shannon(F.col("_chars"), F.col("_usual_chars"))),
            "word_distance": F.when(F.col("_long"), jensen_shannon(F.col("_bins"), F.col("_usual_bins"))),
            "base_failed": (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")),
        }
    )
    strange = (F.coalesce("char_distance", F.lit(0.0)) > MAX_CHAR_DISTANCE) | (F.coalesce("word_distance", F.lit(0.0)) > MAX_WORD_DISTANCE)
    return judged.withColumn("kept", ~F.col("base_failed") & ~strange).drop("_lang", "_long", "_chars", "_bins", "_usual_chars", "_usual_bins")


def judge(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """Add the counts, both distances, ``base_failed`` and ``kept`` to every document.

    Null texts count as empty, and empty texts fail on their word count. Rows
    of an unknown or null language are compared with all such rows together.
    Columns that already have one of these names are replaced; repeated rows
    are judged alike.
    """
    return verdicts(stored(measure(docs, text, lang), "quality-rules"))


def document_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Judge all documents and report the counts behind each verdict."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "lang")
    return verdicts(stored(measure(docs).drop("text", "lang"), "quality-rules")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "char_distance", "word_distance"
    )
