"""Finds licence notices, grants and terms in documents.

Winnowed fingerprints of the licence templates lie in an inverted index: of
every few neighbouring runs of words the one with the least hash. A document
that holds a fingerprint is aligned with the template along a band, which
gives the share of the template that it covers and where. Long terms are cut
into pieces, and what a document covers of these is summed for each licence.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from fleetlens.llm.license_texts import LICENSE_TERMS, LICENSE_TEXTS
from fleetlens.llm.passages import Found, PassageIndex, apart, words_of

FINGERPRINT_WORDS = 3
#: Of so many neighbouring fingerprints, one is in the index.
WINNOW_WINDOW = 3
#: Share of a template's words, in order, that makes a finding.
MIN_COVERAGE = 0.8
#: Words of a piece of long terms, of its fingerprints, and how many of these and what share of the piece count.
PIECE_WORDS = 200
PIECE_FINGERPRINT_WORDS = 5
PIECE_FINGERPRINTS = 3
PIECE_COVERAGE = 0.5


def winnowed_index(passages: Sequence[Sequence[str]], width: int) -> PassageIndex:
    """Index of the passages' winnowed fingerprints of ``width`` words."""
    index = PassageIndex(passages, width)
    keys = np.repeat(index.seeds, index.count)
    order = np.lexsort((index.place, index.passage))
    chosen = np.zeros(len(keys), bool)
    for own in np.split(order, np.flatnonzero(np.diff(index.passage[order])) + 1):
        for first in range(max(1, len(own) - WINNOW_WINDOW + 1)):
            window = own[first : first + WINNOW_WINDOW]
            chosen[window[np.argmin(keys[window])]] = True
    index.keep(chosen)
    return index


class TermsIndex:
    """Finds long terms by their pieces."""

    def __init__(self, terms: Sequence[str]):
        words = [words_of(text) for text in terms]
        cuts = [(k, at) for k, own in enumerate(words) for at in range(0, len(own), PIECE_WORDS)]
        self.index = winnowed_index([words[k][at : at + PIECE_WORDS] for k, at in cuts], PIECE_FINGERPRINT_WORDS)
        self.owner = [k for k, _ in cuts]
        self.offset = [at * len(terms[k]) / len(words[k]) for k, at in cuts]
        self.words = [len(own) for own in words]
        self.chars = [len(text) for text in terms]
        # A text with fewer characters can't hold enough words of any terms.
        self.shortest = min((sum(sorted(len(w) + 1 for w in own)[: int(MIN_COVERAGE * len(own))]) for own in words), default=0) - 1

    def find(self, texts: Sequence[str]) -> Iterator[Found]:
        """Terms in the texts, by their number: each place around which pieces that cover enough of them lie."""
        rows = [i for i, text in enumerate(texts) if len(text) >= self.shortest]
        parts: dict[tuple[int, int], list[tuple[float, Found]]] = {}
        for piece in self.index.find([texts[i] for i in rows], PIECE_COVERAGE, PIECE_FINGERPRINTS):
            lead = piece.start - self.offset[piece.passage]
            parts.setdefault((rows[piece.text], self.owner[piece.passage]), []).append((lead, piece))
        for (text, terms), own in parts.items():
            own.sort(key=lambda part: part[0])
            # Pieces of one copy lie where its start tells, so a jump begins another copy.
            jumps = [k for k in range(1, len(own)) if own[k][0] - own[k - 1][0] > self.chars[terms] / 4]
            for first, last in zip([0, *jumps], [*jumps, len(own)]):
                best: dict[int, Found] = {}
                for _, piece in own[first:last]:
                    best[piece.passage] = max(piece, best.get(piece.passage, piece), key=lambda p: p.coverage)
                coverage = sum(p.coverage * int(self.index.sizes[p.passage]) for p in best.values()) / self.words[terms]
                if coverage >= MIN_COVERAGE:
                    yield Found(text, terms, coverage, min(p.start for p in best.values()), max(p.end for p in best.values()))


def _whole(found: Sequence[Found]) -> list[Found]:
    """Findings that don't lie in, or repeat the place of, one that covers more text."""
    places: dict[tuple[int, int, int], Found] = {}
    for own in sorted(found, key=lambda f: (f.coverage, -f.passage)):
        places[own.text, own.start, own.end] = own
    by_text: dict[int, list[tuple[float, int, int]]] = {}
    for own in places.values():
        by_text.setdefault(own.text, []).append((own.coverage * (own.end - own.start), own.start, own.end))
    return [places[text, start, end] for text, own in sorted(by_text.items()) for _, start, end in apart(own)]


def find_licenses(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    templates: Sequence[tuple[str, str, str]] = LICENSE_TEXTS,
    terms: Sequence[tuple[str, str]] = LICENSE_TERMS,
) -> DataFrame:
    """Licences in documents: ``doc_id``, ``license``, ``form``, ``coverage``, characters ``start`` to ``end``, and ``matched``, that text.

    Every place of a licence is reported; of findings that overlap, the one that
    covers most text. Null and empty texts hold nothing.
    """
    schema = T.StructType(
        [
            T.StructField("doc_id", docs.schema[doc_id].dataType),
            T.StructField("license", T.StringType()),
            T.StructField("form", T.StringType()),
            T.StructField("coverage", T.DoubleType()),
            T.StructField("start", T.LongType()),
            T.StructField("end", T.LongType()),
            T.StructField("matched", T.StringType()),
        ]
    )
    types = [f.type for f in to_arrow_schema(schema)]
    names = [(license_, form) for license_, form, _ in templates] + [(license_, "terms") for license_, _ in terms]
    indexes = winnowed_index([words_of(own) for _, _, own in templates], FINGERPRINT_WORDS), TermsIndex([own for _, own in terms])
    held = docs.sparkSession.sparkContext.broadcast(indexes)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            short, long = held.value
            found = _whole([*short.find(texts, MIN_COVERAGE), *(f._replace(passage=len(templates) + f.passage) for f in long.find(texts))])
            if found:
                columns = [
                    batch.column(0).take(pa.array([f.text for f in found])),
                    pa.array([names[f.passage][0] for f in found]),
                    pa.array([names[f.passage][1] for f in found]),
                    *(pa.array([getattr(f, c) for f in found]) for c in ("coverage", "start", "end")),
                    pa.array([texts[f.text][f.start : f.end] for f in found]),
                ]
                yield pa.RecordBatch.from_arrays([c.cast(t) for c, t in zip(columns, types, strict=True)], names=schema.names)

    return docs.where(F.col(text).isNotNull()).select(doc_id, text).mapInArrow(search, schema)


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence notices and texts in all documents."""
    return find_licenses(spark.read.parquet(f"{sf_dir}/documents.parquet"))
