"""Stretches of a text that repeat one phrase over and over, found exactly with suffix trees.

A *run* is a stretch of words in which words ``period`` apart are the same and which no neighbouring word extends. Every
run holds a Lyndon root: the longest Lyndon word that starts at some position, under the order of words or its reverse.
So each position gives two candidates. Each is extended to the right by the longest common extension of its two ends in
the suffix tree of the text, and to the left in the tree of the reversed text. An extension is the depth of the lowest
common ancestor of two leaves, which an Euler tour answers in constant time.

Trees are built only where a run can be: inside a run of enough repeats every word belongs to a phrase of ``gram`` words
that stands once more within a third of the stretch. All other words are passed over after one sort.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cityblotter.llm.textarrays import U, byte_prefix_hashes, mix, prefix_hashes, span_hashes, text_chunks, words

SHORTEST = 24
REPEATS = 3
FOUND = "doc_id long, runs array<struct<start:long,length:long,period:long>>, collapsed string"


class SuffixTree:
    """Ukkonen's suffix tree of a list of numbers from 1 on, with leaf order and common extensions."""

    def __init__(self, symbols: list[int]):
        text = [*symbols, 0]
        self.size, self.width = len(text), max(text) + 1
        self._build(text)
        keys = np.fromiter(self.child, np.int64, len(self.child))
        self._parent, self._symbol = keys // self.width, keys % self.width
        self._node = np.fromiter(self.child.values(), np.int64, len(keys))
        del self.child
        order, between = self._tour(self._symbol)
        self.rank = np.empty(self.size, np.int64)
        self.rank[order] = np.arange(self.size)
        # Shallowest depth of the tour between leaves 2**k apart.
        self.shallowest = [np.array(between, np.int32)]
        step = 1
        while 2 * step <= self.size:
            last = self.shallowest[-1]
            self.shallowest.append(np.minimum(last[:-step], last[step:]))
            step *= 2

    def _build(self, text: list[int]) -> None:
        n, width = self.size, self.width
        start, stop, link, leaf = [0], [0], [0], [-1]
        child: dict[int, int] = {}
        node = edge = length = left = leaves = 0
        for i, symbol in enumerate(text):
            left += 1
            fresh = 0  # inner node that still needs its suffix link
            while left:
                if not length:
                    edge = i
                key = node * width + text[edge]
                below = child.get(key)
                if below is None:
                    parent = node
                else:
                    span = stop[below] - start[below]
                    if length >= span:
                        node, edge, length = below, edge + span, length - span
                        continue
                    at = start[below] + length
                    if text[at] == symbol:
                        length += 1
                        if fresh:
                            link[fresh] = node
                        break
                    parent = len(start)
                    start.append(start[below])
                    stop.append(at)
                    link.append(0)
                    leaf.append(-1)
                    child[key] = parent
                    start[below] = at
                    child[parent * width + text[at]] = below
                    key = parent * width + symbol
                if fresh:
                    link[fresh] = parent
                fresh = parent if parent != node else 0
                child[key] = len(start)
                start.append(i)
                stop.append(n)
                link.append(0)
                leaf.append(leaves)
                leaves += 1
                left -= 1
                if node:
                    node = link[node]
                elif length:
                    length -= 1
                    edge = i - left + 1
        self.start, self.stop, self.leaf, self.child = start, stop, leaf, child

    def _tour(self, symbol: np.ndarray) -> tuple[list[int], list[int]]:
        """Suffixes in the order of a tour that visits children by ``symbol``, and for each the depth of its lowest common
        ancestor with the one before it."""
        order = np.lexsort((-symbol, self._parent))
        first = np.searchsorted(self._parent[order], np.arange(len(self.start) + 1)).tolist()
        nodes = self._node[order].tolist()
        start, stop, leaf = self.start, self.stop, self.leaf
        suffixes, between, shared = [], [], 0
        stack = [(0, 0, 0)]
        while stack:
            node, above, branch = stack.pop()
            if branch >= 0:
                shared = branch
            if leaf[node] >= 0:
                suffixes.append(leaf[node])
                between.append(shared)
                continue
            depth = above + stop[node] - start[node]
            low, high = first[node], first[node + 1]
            stack.extend([(n, depth, depth) for n in nodes[low:high - 1]])
            stack.append((nodes[high - 1], depth, -1))
        return suffixes, between

    def reversed_rank(self) -> np.ndarray:
        """Ranks of the suffixes when words compare the other way round and an end still comes before any word."""
        rank = np.empty(self.size, np.int64)
        rank[self._tour(np.where(self._symbol, self.width - self._symbol, 0))[0]] = np.arange(self.size)
        return rank

    def extension(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the longest common prefix of the suffixes at ``a`` and at ``b``, which differ."""
        a, b = self.rank[a], self.rank[b]
        low, high = np.minimum(a, b) + 1, np.maximum(a, b) + 1
        level = np.frexp(high - low)[1] - 1
        out = np.empty(len(a), np.int64)
        for k in np.unique(level):
            at = level == k
            table = self.shallowest[k]
            out[at] = np.minimum(table[low[at]], table[high[at] - (1 << int(k))])
        return out


def lyndon_ends(rank: np.ndarray) -> np.ndarray:
    """Where the longest Lyndon word from each position ends: at the next suffix of smaller rank."""
    values, ends = rank.tolist(), [0] * len(rank)
    for i in range(len(values) - 2, -1, -1):
        j, own = i + 1, values[i]
        while values[j] > own:
            j = ends[j]
        ends[i] = j
    return np.array(ends[:-1])


def find_runs(symbols: list[int], shortest: int = SHORTEST, repeats: int = REPEATS) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs of ``shortest`` or more words and ``repeats`` or more periods, by start and period."""
    n = len(symbols)
    if n < max(shortest, 2):
        return []
    ahead, behind = SuffixTree(symbols), SuffixTree(symbols[::-1])
    found = []
    for rank in (ahead.rank, ahead.reversed_rank()):
        end = lyndon_ends(rank)
        begin = np.flatnonzero((end < n) & (repeats * (end - np.arange(n)) <= n))
        end = end[begin]
        left, right = begin - behind.extension(n - begin, n - end), end + ahead.extension(begin, end)
        found.append(np.stack([left, right - left, end - begin], 1))
    runs = np.unique(np.concatenate(found), axis=0)
    keep = (runs[:, 1] >= shortest) & (runs[:, 1] >= repeats * runs[:, 2])
    return [tuple(r) for r in runs[keep].tolist()]


def repeating_stretches(word: np.ndarray, first: np.ndarray, shortest: int, repeats: int) -> list[tuple[int, int]]:
    """Stretches [start, end) of words outside of which no text has a run; ``word`` holds hashes, ``first`` each text's first word."""
    gram = shortest - shortest // repeats
    room = np.repeat(first[1:], np.diff(first)) - np.arange(len(word))
    start = np.flatnonzero(room >= gram)
    text = np.searchsorted(first, start, "right").astype(U)
    phrase = span_hashes(prefix_hashes(word), start, start + gram) + mix(text)
    order = np.argsort(phrase, kind="stable")
    apart = np.where(phrase[order[1:]] == phrase[order[:-1]], start[order[1:]] - start[order[:-1]], len(word))
    near = np.full(len(start), len(word))
    near[order[1:]] = apart
    near[order[:-1]] = np.minimum(near[order[:-1]], apart)
    start, near = start[near < len(word)], near[near < len(word)]
    while len(start):
        # Phrases that touch form a stretch; texts are kept apart.
        opens = np.ones(len(start), bool)
        opens[1:] = (start[1:] > start[:-1] + gram) | (np.searchsorted(first, start[1:], "right") > np.searchsorted(first, start[:-1], "right"))
        begin = np.flatnonzero(opens)
        stop = start[np.append(begin[1:], len(start)) - 1] + gram
        length = stop - start[begin]
        fits = near * repeats <= np.repeat(length, np.diff(np.append(begin, len(start))))
        if fits.all():
            return [(a, b) for a, b in zip(start[begin].tolist(), stop.tolist()) if b - a >= shortest]
        start, near = start[fits], near[fits]
    return []


def _collapse(shortest: int, repeats: int):
    run_type = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first_text, data, offsets in text_chunks(batch.column(1)):
                begin, end, first = words(data, offsets)
                stretches = repeating_stretches(span_hashes(byte_prefix_hashes(data), begin, end), first, shortest, repeats)
                runs: dict[int, list] = {}
                for a, b in stretches:
                    numbers: dict[bytes, int] = {}
                    held = bytes(data[begin[a]:end[b - 1]]).split()
                    text = int(np.searchsorted(first, a, "right")) - 1
                    for start, length, period in find_runs([numbers.setdefault(w, len(numbers) + 1) for w in held], shortest, repeats):
                        runs.setdefault(text, []).append((start + a - int(first[text]), length, period))
                texts = []
                for text in range(len(offsets) - 1):
                    held = bytes(data[offsets[text]:offsets[text + 1]]).split()
                    if text in runs:
                        kept = np.ones(len(held), bool)
                        for start, length, period in runs[text]:
                            kept[start + period:start + length] = False
                        held = [w for w, k in zip(held, kept.tolist()) if k]
                    texts.append(b" ".join(held).decode())
                n = len(texts)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first_text, n),
                     pa.array([[dict(zip(("start", "length", "period"), r)) for r in sorted(runs.get(t, ()), key=lambda r: (r[0], r[2]))]
                               for t in range(n)], pa.list_(run_type)),
                     pa.array(texts, pa.string())], ["doc_id", "runs", "collapsed"])
    return run


def collapse_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shortest: int = SHORTEST,
                  repeats: int = REPEATS) -> DataFrame:
    """Find every run of at least ``shortest`` words and ``repeats`` periods, and the text with one period of each left.

    Returns a row per input row: ``doc_id``, ``runs`` (first word from 0, length and smallest period in words, by start and
    period) and ``collapsed``: the words outside of runs or in a run's first period, joined by one blank. Words end at ASCII
    white space. NULL, empty and blank texts have no runs and collapse to an empty text. Repeated rows give repeated
    results, a NULL id stays NULL and other columns are ignored. A task holds the trees of one stretch at a time.
    """
    return docs.select(F.col(id_column).cast("long"), F.col(text_column).cast("string")).mapInArrow(_collapse(shortest, repeats), FOUND)


def summarize_runs(found: DataFrame) -> DataFrame:
    """One row per text of :func:`collapse_runs`: number of runs, the run of most repeats, digests of all runs and of the text.

    Of runs with equally many repeats the first one counts, then that of the smallest period. Its columns are NULL without runs.
    """
    more = lambda best, run: run["length"] * best["period"] > best["length"] * run["period"]
    best = F.aggregate("runs", F.get("runs", F.lit(0)), lambda best, run: F.when(more(best, run), run).otherwise(best))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.floor(1000 * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
