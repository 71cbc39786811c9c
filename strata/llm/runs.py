"""Finds runs of repeated words inside a text and keeps only their first period.

A run repeats some sequence of words back to back. Every word of a long enough
run lies in a window of words that the text holds twice, so only stretches
covered by such windows are searched. There, suffix trees of the words and of
their reversal answer how far two places agree to the right and to the left:
the depth of the lowest node that an Euler tour passes between their leaves.
Every run contains a Lyndon word of its period's length under one of two
opposite orders, so extending the longest Lyndon word at each place both ways
finds all runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.substrings import window_hashes

RUN_TYPE = "array<struct<start:long,length:long,period:long>>"
_ARROW_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


class SuffixTree:
    """Ukkonen's tree of a sequence of integers from 1 to width - 1; an end mark 0 is appended."""

    def __init__(self, sequence: list[int], width: int):
        text = [*sequence, 0]
        self.size = size = len(text)
        child: dict[int, int] = {}  # by parent * width + first symbol of the edge
        start, end, link, suffix = [0], [0], [0], [-1]
        node = edge = length = waiting = 0
        for at, symbol in enumerate(text):
            waiting += 1
            unlinked = 0
            while waiting:
                if not length:
                    edge = at
                key = node * width + text[edge]
                below = child.get(key)
                if below is None:
                    parent = node
                else:
                    step = end[below] - start[below]
                    if length >= step:
                        edge, length, node = edge + step, length - step, below
                        continue
                    middle = start[below] + length
                    if text[middle] == symbol:
                        length += 1
                        if unlinked:
                            link[unlinked] = node
                        break
                    parent = len(start)
                    start.append(start[below]), end.append(middle), link.append(0), suffix.append(-1)
                    child[key] = parent
                    child[parent * width + text[middle]] = below
                    start[below] = middle
                child[parent * width + symbol] = len(start)
                start.append(at), end.append(size), link.append(0), suffix.append(at - waiting + 1)
                if unlinked:
                    link[unlinked] = parent
                unlinked = parent if below is not None else 0
                waiting -= 1
                if node:
                    node = link[node]
                elif length:
                    length -= 1
                    edge = at - waiting + 1
        self.width, self.suffix = width, suffix
        self.edge_length = np.array(end) - np.array(start)
        self.keys = np.fromiter(child.keys(), np.int64, len(child))
        self.nodes = np.fromiter(child.values(), np.int64, len(child))

    def tour(self, falling: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Suffixes in order, and the depth of the lowest node passed before each.

        Falling order compares symbols the other way round; the end mark stays lowest.
        """
        parent, symbol = np.divmod(self.keys, self.width)
        order = np.lexsort((symbol if falling else -symbol, parent))
        if falling:  # children are pushed last to first, so the end mark goes to the end
            order = order[np.lexsort((symbol[order] == 0, parent[order]))]
        below = self.nodes[order].tolist()
        first = np.searchsorted(parent[order], np.arange(len(self.suffix) + 1)).tolist()
        above = [0] * len(self.suffix)
        depth, length, suffix = [0] * len(self.suffix), self.edge_length.tolist(), self.suffix
        leaves, lowest, turn, stack = [], [], -1, [0]
        while stack:
            node = stack.pop()
            if turn < 0:
                turn = depth[above[node]]
            if suffix[node] >= 0:
                leaves.append(suffix[node])
                lowest.append(turn)
                turn = -1
            else:
                depth[node] = depth[above[node]] + length[node]
                for next_node in below[first[node] : first[node + 1]]:
                    above[next_node] = node
                    stack.append(next_node)
        return np.array(leaves), np.array(lowest, np.int32)


class Agreement:
    """How many symbols two suffixes share, in constant time each."""

    def __init__(self, leaves: np.ndarray, lowest: np.ndarray):
        self.rank = np.empty_like(leaves)
        self.rank[leaves] = np.arange(len(leaves))
        self.levels = [lowest]
        while (half := 1 << (len(self.levels) - 1)) * 2 <= len(lowest):
            self.levels.append(np.minimum(self.levels[-1][:-half], self.levels[-1][half:]))

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """For arrays of suffixes that differ pairwise."""
        low, high = np.sort([self.rank[a], self.rank[b]], axis=0)
        level = np.frexp(high - low)[1] - 1
        out = np.empty(len(a), np.int64)
        for k in np.unique(level):
            own = level == k
            out[own] = np.minimum(self.levels[k][low[own] + 1], self.levels[k][high[own] + 1 - (1 << k)])
        return out


def _lyndon_lengths(rank: np.ndarray) -> np.ndarray:
    """Length of the longest Lyndon word at each place: up to the next smaller suffix."""
    ranks, out, open_places = rank.tolist(), [0] * (len(rank) - 1), [len(rank) - 1]
    for at in range(len(rank) - 2, -1, -1):
        own = ranks[at]
        while ranks[open_places[-1]] > own:
            open_places.pop()
        out[at] = open_places[-1] - at
        open_places.append(at)
    return np.array(out, np.int64)


def maximal_runs(words: list[bytes], least: int, times: int) -> np.ndarray:
    """(start, length, period) of every maximal run of at least ``least`` words and ``times`` periods."""
    ids: dict[bytes, int] = {}
    sequence = [ids.setdefault(w, len(ids) + 1) for w in words]
    size, width = len(words), len(ids) + 1
    tree = SuffixTree(sequence, width)
    leaves, lowest = tree.tour()
    right = Agreement(leaves, lowest)
    left = Agreement(*SuffixTree(sequence[::-1], width).tour())
    opposite = np.empty_like(leaves)
    opposite[tree.tour(falling=True)[0]] = np.arange(len(leaves))
    found, at = [], np.arange(size)
    for rank in (right.rank, opposite):
        period = _lyndon_lengths(rank)
        before, after = left(size - at, size - at - period), right(at, at + period)
        length = before + period + after
        keep = length >= np.maximum(least, times * period)
        found.append(np.stack([at - before, length, period], axis=1)[keep])
    return np.unique(np.concatenate(found), axis=0)


def _stretches(words: list[bytes], window: int) -> Iterator[tuple[int, int]]:
    """Longest stretches covered by windows that occur twice."""
    hashes = window_hashes(words, window)
    order = np.argsort(hashes, kind="stable")
    same = hashes[order[1:]] == hashes[order[:-1]]
    starts = np.unique(np.concatenate([order[1:][same], order[:-1][same]]))
    if len(starts):
        gaps = np.flatnonzero(np.diff(starts) > window)
        yield from zip(starts[[0, *(gaps + 1)]].tolist(), (starts[[*gaps, -1]] + window).tolist())


def word_runs(words: list[bytes], least: int = 24, times: int = 3) -> np.ndarray:
    """(start, length, period) of all maximal runs of a text, by start and period."""
    found = [np.empty((0, 3), np.int64)]
    for start, end in _stretches(words, least - least // times):
        found.append(maximal_runs(words[start:end], least, times) + [start, 0, 0])
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def without_runs(docs: DataFrame, least: int = 24, times: int = 3) -> DataFrame:
    """doc_id, ``n_words``, ``runs`` and the ``collapsed`` text for every row of docs.

    A run is a stretch of at least ``least`` words and ``times`` periods whose
    words equal those one period away, as long as it can be. Words are numbered
    from 0. The collapsed text drops what any run holds after its first period
    and joins the rest by single spaces. Null and empty texts have no runs and
    collapse to an empty text; repeated rows give repeated rows. A text has to
    fit in its task, with about 1 kB for each word of a repetitive stretch.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, runs, texts = [], [], []
            for text in batch.column(1):
                words = (text.as_py() or b"").split()
                found = word_runs(words, least, times)
                counts.append(len(words))
                runs.append([dict(zip(("start", "length", "period"), r)) for r in found.tolist()])
                if len(found):
                    change = np.zeros(len(words) + 1, np.int64)
                    np.add.at(change, found[:, 0] + found[:, 2], 1)
                    np.add.at(change, found[:, 0] + found[:, 1], -1)
                    words = [words[k] for k in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
                texts.append(b" ".join(words).decode())
            columns = [batch.column(0), pa.array(counts, pa.int64()), pa.array(runs, _ARROW_RUNS), pa.array(texts, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_words", "runs", "collapsed"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", F.col("text").cast("binary"))
    return rows.mapInArrow(find, f"doc_id {id_type}, n_words long, runs {RUN_TYPE}, collapsed string")
