"""Helpers shared by the operators that work on Arrow batches of texts."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Characters that one numpy step holds at a time; a longer text is a chunk of its own.
CHUNK_CHARS = 1_000_000


def id_fold(doc_id: str, folds: int) -> Column:
    """The fold of a row, from the CRC-32 of its id as text; null ids fall in fold 0."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds, F.lit(0))


def chunks(texts: Sequence[str], chars: int = CHUNK_CHARS) -> Iterator[list[str]]:
    """Consecutive runs of whole texts of about ``chars`` characters each."""
    run: list[str] = []
    held = 0
    for text in texts:
        if run and held + len(text) > chars:
            yield run
            run, held = [], 0
        run.append(text)
        held += len(text)
    if run:
        yield run


def codepoints(texts: Sequence[str], end: str = "\n") -> tuple[np.ndarray, np.ndarray]:
    """Code points of the texts, each followed by ``end``, and where each text starts."""
    points = np.frombuffer((end.join(texts) + end).encode("utf-32-le", "surrogatepass"), np.uint32)
    sizes = np.fromiter((len(text) + len(end) for text in texts), np.int64, len(texts))
    return points, np.cumsum(sizes) - sizes


def ragged(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Indices of the runs ``starts[i] .. starts[i] + sizes[i]``, one after another."""
    total = int(sizes.sum())
    offsets = np.cumsum(sizes) - sizes
    return np.arange(total, dtype=np.int64) + np.repeat(starts - offsets, sizes)
