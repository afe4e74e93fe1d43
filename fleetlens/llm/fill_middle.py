"""Fill-in-the-middle training texts.

A text is cut at two random token borders into prefix, middle and suffix, and
written so that a model reads the first and the last part before the middle.

Tokens are counted by chunks. A rolling hash over the last characters decides
where a chunk ends, so a passage that many documents share falls into the same
chunks in each of them. A worker remembers what it found in a chunk (its token
borders and whether it begins and ends with white space) under the chunk's own
content and counts it once. Adding up the chunks gives a text's tokens and the
chunk that a cut lies in; only that chunk is looked at again.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate, islice
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
SEED = 42
#: Texts in a hundred that are rearranged, and those of them that start with the suffix.
FIM_PERCENT = 50
SPM_PERCENT = 80

#: Characters that the rolling hash sees, a power of two.
WINDOW = 16
#: A chunk ends where so many low bits of the hash are zero: after 1,024 characters on average.
BORDER_BITS = 10
#: A chunk without such a place ends after so many characters.
MAX_CHUNK = 16_384
#: Characters hashed at a time.
BLOCK = 1 << 20
#: Characters of chunks that a worker remembers before it starts afresh.
MEMORY_CHARS = 16_000_000

_SPACES = r"\x20\x09-\x0D"
#: A token ends between these two characters; the last one ends with the text.
_TOKEN_END = re.compile(f"[^{_SPACES}][{_SPACES}]")
_SPACE = re.compile(f"[{_SPACES}]")


class Chunk(NamedTuple):
    """What is remembered of a chunk."""

    ends: int
    starts_in_space: bool
    stops_in_space: bool


def chunk_starts(text: str) -> list[int]:
    """Where the chunks of a text start, and its length at the end."""
    borders = [0]
    for first in range(0, len(text), BLOCK):
        # Each block also sees the characters before it, so borders don't depend on blocks.
        seen = max(0, first - WINDOW + 1)
        rolled = np.frombuffer(text[seen : first + BLOCK].encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
        rolled = (rolled + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        factor, width = 0x100000001B3, 1
        while width < WINDOW:
            rolled[width:] += rolled[:-width] * np.uint64(factor)
            factor, width = factor * factor % (1 << 64), 2 * width
        low = (rolled >> np.uint64(32)) & np.uint64((1 << BORDER_BITS) - 1)
        for end in (np.flatnonzero(low[first - seen :] == 0) + first + 1).tolist():
            borders.extend(range(borders[-1] + MAX_CHUNK, end, MAX_CHUNK))
            borders.append(end)
    borders.extend(range(borders[-1] + MAX_CHUNK, len(text), MAX_CHUNK))
    if borders[-1] < len(text):
        borders.append(len(text))
    return borders


class TokenCounter:
    """Counts tokens and finds their borders, remembering chunks by their content."""

    def __init__(self) -> None:
        self.known: dict[str, Chunk] = {}
        self.held = 0

    def look_at(self, chunk: str) -> Chunk:
        found = self.known.get(chunk)
        if found is None:
            found = Chunk(len(_TOKEN_END.findall(chunk)), bool(_SPACE.match(chunk[0])), bool(_SPACE.match(chunk[-1])))
            if self.held + len(chunk) > MEMORY_CHARS:
                self.known, self.held = {}, 0
            self.known[chunk] = found
            self.held += len(chunk)
        return found

    def cut(self, text: str, first: int, second: int) -> tuple[int, int, int]:
        """The number ``n`` of tokens, and the characters before the cuts.

        The cuts come after ``first % (n + 1)`` and ``second % (n + 1)`` tokens,
        the smaller number first.
        """
        if not text:
            return 0, 0, 0
        starts = chunk_starts(text)
        chunks = [self.look_at(text[a:b]) for a, b in zip(starts, starts[1:])]
        # A token can also end exactly where a chunk starts.
        joints = [0, *(int(b.starts_in_space and not a.stops_in_space) for a, b in zip(chunks, chunks[1:]))]
        ends = list(accumulate(chunk.ends + joint for chunk, joint in zip(chunks, joints)))
        n = ends[-1] + 1

        def place(tokens: int) -> int:
            if tokens in (0, n):
                return len(text) if tokens else 0
            k = bisect_left(ends, tokens)
            within = tokens - (ends[k - 1] if k else 0) - joints[k]
            if not within:
                return starts[k]
            return next(islice(_TOKEN_END.finditer(text, starts[k], starts[k + 1]), within - 1, None)).start() + 1

        low, high = sorted((first % (n + 1), second % (n + 1)))
        return n, place(low), place(high)


def token_cuts(text: Column, first: Column, second: Column) -> Column:
    """Struct of ``n``, ``start`` and ``stop``: a text's tokens and the characters before its middle and its suffix."""

    @F.pandas_udf("n long, start long, stop long")
    def batch(columns: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        counter = TokenCounter()
        for texts, firsts, seconds in columns:
            rows = [counter.cut(*row) for row in zip(texts, firsts, seconds)]
            yield pd.DataFrame(rows, columns=["n", "start", "stop"], dtype="int64")

    return batch(text, first, second)


def fill_in_middle(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", seed: int = SEED, fim_percent: int = FIM_PERCENT, spm_percent: int = SPM_PERCENT
) -> DataFrame:
    """Add ``n``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix first) or
    ``plain``: texts that stay as they are, among them empty ones and those that
    hold a marker. Both character counts are null for plain texts. The cuts
    depend on seed and id alone, so reruns and repeated rows agree; a null id
    counts as an empty one, a null text as an empty text. Existing columns of
    these names are replaced, and names that begin with an underscore are kept
    for the operator.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 1 + 8 * k, 8), 16, 10).cast("long") for k in range(4)]
    whole = F.coalesce(F.col(text), F.lit(""))
    marked = whole.contains(PREFIX) | whole.contains(SUFFIX) | whole.contains(MIDDLE)
    plain = (whole == "") | marked | (draws[2] % 100 >= fim_percent)
    cut = docs.withColumns(
        {
            "_cuts": token_cuts(whole, draws[0], draws[1]),
            "form": F.when(plain, "plain").when(draws[3] % 100 < spm_percent, "spm").otherwise("psm"),
        }
    )
    start, stop = F.col("_cuts.start").cast("int"), F.col("_cuts.stop").cast("int")
    prefix, middle = F.substring(whole, F.lit(1), start), F.substring(whole, start + 1, stop - start)
    suffix = F.substring(whole, stop + 1, F.length(whole))
    rearranged = F.col("form") != "plain"
    return cut.withColumns(
        {
            "n": F.col("_cuts.n"),
            "prefix_chars": F.when(rearranged, F.col("_cuts.start")),
            "middle_chars": F.when(rearranged, F.col("_cuts.stop") - F.col("_cuts.start")),
            "output": F.when(F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
            .when(F.col("form") == "spm", F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
            .otherwise(whole),
        }
    ).drop("_cuts")


def restore(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` made ``output`` from."""
    ends, middle = F.split_part(output, F.lit(MIDDLE), F.lit(1)), F.split_part(output, F.lit(MIDDLE), F.lit(2))

    def parts(second_marker: str) -> tuple[Column, Column]:
        """The part after the first marker, and that after the second."""
        before, after = (F.split_part(ends, F.lit(second_marker), F.lit(k)) for k in (1, 2))
        return F.substring(before, F.lit(len(PREFIX) + 1), F.length(before)), after

    prefix, suffix = parts(SUFFIX)
    late_suffix, late_prefix = parts(PREFIX)
    return F.when(form == "psm", F.concat(prefix, middle, suffix)).when(form == "spm", F.concat(late_prefix, middle, late_suffix)).otherwise(output)


def document_infills(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's cuts, with digests of the training text and of the text rebuilt from it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return fill_in_middle(docs).select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restore(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
