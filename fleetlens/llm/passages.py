"""Search for copies of given passages inside long texts.

Runs of a few words that a text shares with a passage seed an alignment; a
banded Smith-Waterman alignment then tells how much of the passage the text
holds, with words changed, left out or put in.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from itertools import repeat
from typing import NamedTuple

import numpy as np

from fleetlens.llm.batches import chunks, ragged

_WORD = re.compile(r"[^\W_]+")
#: Diagonals that share an alignment, and how far it may drift from them.
SPREAD = 16
DRIFT = 8
MATCH, MISS, GAP = 2, 1, 1
#: Words of the longest passage; the fields of a packed cell have this many values.
MAX_PASSAGE_WORDS = 4_000
_FIELD = 14
_SCORE = 3 * _FIELD


def _lower(text: str) -> str:
    """The text in lower case, with every character at its place."""
    return text.replace("\u0130", "i").lower()  # the only one that would become two


def words_of(text: str) -> list[str]:
    return _WORD.findall(_lower(text))


class Alignment(NamedTuple):
    """For each pair: matched words, and first and last aligned place in the passage and in the window."""

    matches: np.ndarray
    passage_start: np.ndarray
    start: np.ndarray
    passage_end: np.ndarray
    end: np.ndarray


def align(passages: np.ndarray, windows: np.ndarray) -> Alignment:
    """Best local alignment of each passage with its window, along a band of diagonals.

    Both arrays hold word ids with one column per pair, padded with different
    negative numbers. A window is longer than its passage by the band's width.
    All cells of an antidiagonal, over all pairs, are one step. A cell packs
    its score above the matches and the start of its path, which move along.
    """
    size, pairs = passages.shape
    band = len(windows) - size
    nothing = np.int64(-1) << 60
    last, older = (np.full((size + 2, pairs), nothing) for _ in range(2))
    best = np.zeros(pairs, np.int64)
    ends = np.zeros((2, pairs), np.int64)
    hit = (MATCH << _SCORE) | (1 << 2 * _FIELD)
    for k in range(2 * size + band - 1):
        low, high = max(0, (k - band + 2) // 2), min(size - 1, k // 2)
        if low > high:
            continue
        rows = np.arange(low, high + 1)
        same = passages[low : high + 1] == windows[k - high : k - low + 1][::-1]
        cells = older[low : high + 1] + np.where(same, hit, -(MISS << _SCORE))
        np.maximum(cells, np.maximum(last[low : high + 1], last[low + 1 : high + 2]) - (GAP << _SCORE), out=cells)
        fresh = (rows << _FIELD) | (k - rows)
        np.maximum(cells, fresh[:, None] + np.where(same, hit, 0), out=cells)
        top = cells.max(0)
        better = np.flatnonzero((top >> _SCORE) > (best >> _SCORE))
        if len(better):
            best[better] = top[better]
            row = low + cells[:, better].argmax(0)
            ends[:, better] = row, k - row
        older, last = last, np.full_like(last, nothing)
        last[low + 1 : high + 2] = cells
    field = (1 << _FIELD) - 1
    return Alignment((best >> 2 * _FIELD) & field, (best >> _FIELD) & field, best & field, ends[0], ends[1])


class Found(NamedTuple):
    """A passage in a text: their places, the share of the passage's words, and the characters from start to end."""

    text: int
    passage: int
    coverage: float
    start: int
    end: int


def _spans(text: str) -> list[tuple[int, int]]:
    """First and last character of each word."""
    return [m.span() for m in _WORD.finditer(_lower(text))]


def apart(found: Iterable[tuple[float, int, int]]) -> list[tuple[float, int, int]]:
    """Of (value, start, end) with overlapping places the one of greatest value, in order of place."""
    chosen: list[tuple[int, int, float]] = []
    for value, start, end in sorted(set(found), key=lambda f: (-f[0], f[1], f[2])):
        k = bisect_left(chosen, (end,))
        if not k or chosen[k - 1][1] <= start:
            chosen.insert(k, (start, end, value))
    return [(value, start, end) for start, end, value in chosen]


class PassageIndex:
    """Inverted index from runs of ``width`` words to places in the passages."""

    def __init__(self, passages: Sequence[Sequence[str]], width: int):
        self.width = width
        self.sizes = np.array([len(p) for p in passages], np.int64)
        if self.sizes.max(initial=0) > MAX_PASSAGE_WORDS:
            raise ValueError(f"a passage has more than {MAX_PASSAGE_WORDS} words; cut it")
        self.ids = {w: i for i, w in enumerate(sorted({w for p in passages for w in p}), 1)}
        self.words = np.array([self.ids[w] for p in passages for w in p], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        count = np.maximum(self.sizes - width + 1, 0)
        self.passage = np.repeat(np.arange(len(passages)), count)
        at = ragged(self.starts, count)
        self.place = at - self.starts[self.passage]
        self._sort(self._keys(self.words)[at] if len(at) else np.zeros(0, np.uint64))

    def _keys(self, words: np.ndarray) -> np.ndarray:
        size = max(0, len(words) - self.width + 1)
        keys = np.zeros(size, np.uint64)
        for k in range(self.width):
            keys = (keys + words[k : k + size].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
            keys ^= keys >> np.uint64(32)
        return keys

    def _sort(self, keys: np.ndarray) -> None:
        order = np.argsort(keys, kind="stable")
        self.passage, self.place = self.passage[order], self.place[order]
        self.seeds, self.first, self.count = np.unique(keys[order], return_index=True, return_counts=True)

    def keep(self, entries: np.ndarray) -> None:
        """Leave only the marked entries in the index."""
        keys = np.repeat(self.seeds, self.count)[entries]
        self.passage, self.place = self.passage[entries], self.place[entries]
        self._sort(keys)

    def exact(self, texts: Sequence[str]) -> Iterator[Found]:
        """Every place of passages that are as long as a seed, word for word."""
        done = 0
        for run in chunks(texts):
            ids, starts, at, seed = self.lookup(run)
            entry = ragged(self.first[seed], self.count[seed])
            at = np.repeat(at, self.count[seed])
            text, passage = np.searchsorted(starts, at, side="right") - 1, self.passage[entry]
            spans: dict[int, list[tuple[int, int]]] = {}
            for own, passage_, place in zip(text.tolist(), passage.tolist(), (at - starts[text]).tolist()):
                if own not in spans:
                    spans = {own: _spans(run[own])}
                yield Found(done + own, passage_, 1.0, spans[own][place][0], spans[own][place + self.width - 1][1])
            done += len(run)

    def lookup(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Word ids of the texts, where each text starts, and places and numbers of the seeds found."""
        known = [np.fromiter(map(self.ids.get, own, repeat(0)), np.int64, len(own)) for own in map(words_of, texts)]
        # A word of no passage between texts keeps seeds from running across.
        ids = np.concatenate([x for own in known for x in (own, [0])] or [np.zeros(0, np.int64)]).astype(np.int64)
        sizes = np.array([len(own) + 1 for own in known], np.int64)
        strange = np.concatenate(([0], np.cumsum(ids == 0)))
        at = np.flatnonzero(strange[self.width :] == strange[: max(0, len(strange) - self.width)]) if len(ids) >= self.width else np.zeros(0, np.int64)
        if not len(at) or not len(self.seeds):
            return ids, np.cumsum(sizes) - sizes, at[:0], at[:0]
        keys = self._keys(ids)[at]
        seed = np.minimum(np.searchsorted(self.seeds, keys), len(self.seeds) - 1)
        hit = self.seeds[seed] == keys
        return ids, np.cumsum(sizes) - sizes, at[hit], seed[hit]

    def find(self, texts: Sequence[str], coverage: float, seeds: int = 1) -> Iterator[Found]:
        """Copies of passages in texts that hold ``coverage`` of their words and at least ``seeds`` of their seeds.

        Of copies of one passage that overlap, the one that covers most is found.
        """
        wanted_seeds = np.minimum(seeds, np.bincount(self.passage, minlength=len(self.sizes)))
        done = 0
        for run in chunks(texts):
            ids, starts, at, seed = self.lookup(run)
            text = np.searchsorted(starts, at, side="right") - 1
            entry = ragged(self.first[seed], self.count[seed])
            at, text = np.repeat(at, self.count[seed]), np.repeat(text, self.count[seed])
            passage = self.passage[entry]
            pair = text * len(self.sizes) + passage
            _, inverse, hits = np.unique(pair, return_inverse=True, return_counts=True)
            enough = hits[inverse] >= wanted_seeds[passage] if len(pair) else np.zeros(0, bool)
            diagonal = (at - starts[text] - self.place[entry] + MAX_PASSAGE_WORDS) // SPREAD
            tried = np.unique(np.stack([self.sizes[passage], text, passage, diagonal], 1)[enough], axis=0)
            copies: dict[tuple[int, int], list[tuple[float, int, int]]] = {}
            for first in range(0, len(tried), 2048):
                size, text, passage, diagonal = tried[first : first + 2048].T
                longest, band = int(size.max()), SPREAD + 2 * DRIFT
                rows = np.arange(longest + band)[:, None]
                begin = starts[text] + diagonal * SPREAD - MAX_PASSAGE_WORDS - DRIFT
                stop = np.append(starts, len(ids))[text + 1] - 1
                place = begin + rows
                windows = np.where((place >= starts[text]) & (place < stop), ids[np.clip(place, 0, len(ids) - 1)], -2)
                windows[windows == 0] = -2
                rows = rows[:longest]
                wanted = np.where(rows < size, self.words[np.minimum(self.starts[passage] + rows, len(self.words) - 1)], -1)
                while len(size):
                    out = align(wanted, windows)
                    share = out.matches / size
                    hit = np.flatnonzero(share >= coverage)
                    for i in hit:
                        span = begin[i] - starts[text[i]]
                        own = (float(share[i]), int(span + out.start[i]), int(span + out.end[i]) + 1)
                        copies.setdefault((int(text[i]), int(passage[i])), []).append(own)
                    # The band may hold another copy of a short passage beside the one found.
                    hit = hit[size[hit] * coverage <= band]
                    rows = np.arange(len(windows))[:, None]
                    windows = np.where((rows >= out.start[hit]) & (rows <= out.end[hit]), -2, windows[:, hit])
                    wanted, size, text, passage, begin = wanted[:, hit], size[hit], text[hit], passage[hit], begin[hit]
            spans: dict[int, list[tuple[int, int]]] = {}
            for (own, passage), found in sorted(copies.items()):
                if own not in spans:
                    spans = {own: _spans(run[own])}
                for share, start, end in apart(found):
                    yield Found(done + own, passage, share, spans[own][start][0], spans[own][end - 1][1])
            done += len(run)
