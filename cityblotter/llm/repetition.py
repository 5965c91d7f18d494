"""Quality rules on repetition inside a text, from a suffix array over its words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cityblotter.llm.textarrays import byte_prefix_hashes, span_hashes, text_chunks, words

MIN_WORDS = 50
WINDOW = 3
MAX_WINDOW_PERCENT = 50
LONG_REPEAT = 12
MAX_COVERED = 0.3
MAX_REPEAT = 400
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True


def longest_repeats(word: np.ndarray, text: np.ndarray) -> np.ndarray:
    """For each word, the length of the longest word sequence from there that its text holds more than once.

    Sorts all suffixes by prefix doubling; suffixes of different texts never share a prefix. The ranks of every
    doubling give the longest common prefix of neighbours in the suffix array, and the larger of a suffix's two is
    the longest repeat that starts at it.
    """
    n = len(word)
    out = np.zeros(n, np.int64)
    if n < 2:
        return out
    order = np.lexsort((word, text))
    new = np.ones(n, bool)
    new[1:] = (word[order[1:]] != word[order[:-1]]) | (text[order[1:]] != text[order[:-1]])
    end = np.searchsorted(text, text, "right")
    levels, step = [], 1
    while True:
        # The rank of a suffix is the place of its group's first member, so settled suffixes keep theirs.
        first = np.flatnonzero(new)
        rank = np.empty(n, np.int64)
        size = np.diff(np.append(first, n))
        rank[order] = np.repeat(first, size)
        levels.append(rank)
        open_ = np.flatnonzero(np.repeat(size > 1, size))
        if not len(open_):
            break
        at = order[open_]
        follow = np.where(at + step < end[at], rank[np.minimum(at + step, n - 1)], -1)
        key = rank[at] * (n + 1) + follow + 1
        moved = np.argsort(key, kind="stable")
        order[open_], key = at[moved], key[moved]
        new[open_] = np.append(True, key[1:] != key[:-1])
        step *= 2
    a, b, common = order[:-1].copy(), order[1:].copy(), np.zeros(n - 1, np.int64)
    live = np.flatnonzero(levels[0][a] == levels[0][b])
    a, b = a[live], b[live]
    got = np.zeros(len(live), np.int64)
    stop = end[a]
    for k in range(len(levels) - 1, -1, -1):
        same = (a < stop) & (b < stop)
        same &= levels[k][np.minimum(a, n - 1)] == levels[k][np.minimum(b, n - 1)]
        step = same.astype(np.int64) << k
        got, a, b = got + step, a + step, b + step
    common[live] = got
    out[order[:-1]] = common
    out[order[1:]] = np.maximum(out[order[1:]], common)
    return out


def _covered(start: np.ndarray, length: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` places the union of the spans holds."""
    change = np.bincount(start, minlength=n + 1) - np.bincount(start + length, minlength=n + 1)
    return np.cumsum(change[:n]) > 0


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, data, offsets in text_chunks(batch.column(1)):
            start, end, at = words(data, offsets)
            texts, total = len(offsets) - 1, np.diff(at)
            text = np.repeat(np.arange(texts), total)
            prefix = byte_prefix_hashes(data)

            def per_text(marks: np.ndarray, cuts: np.ndarray) -> np.ndarray:
                return np.diff(np.concatenate([[0], np.cumsum(marks)])[cuts])

            letters = np.zeros(len(data) + 1, np.int64)
            np.cumsum((data & 0xC0) != 0x80, out=letters[1:])
            word_chars = np.bincount(text, letters[end] - letters[start], texts).astype(np.int64)

            cut = np.union1d(np.flatnonzero(data == 10) + 1, offsets)
            line_start, line_end = cut[:-1], cut[1:]
            line_end = line_end - (data[line_end - 1] == 10) if len(line_end) else line_end
            filled = np.searchsorted(start, line_end) > np.searchsorted(start, line_start)
            line_start, line_end = line_start[filled], line_end[filled]
            line_text = np.searchsorted(offsets, line_start, "right") - 1
            line = span_hashes(prefix, line_start, line_end)
            order = np.lexsort((line, line_text))
            again = (line[order][1:] == line[order][:-1]) & (line_text[order][1:] == line_text[order][:-1])
            dup_lines = np.bincount(line_text[order][1:][again], minlength=texts)

            repeat = longest_repeats(span_hashes(prefix, start, end), text)
            n = len(repeat)
            short, long = np.flatnonzero(repeat >= WINDOW), np.flatnonzero(repeat >= LONG_REPEAT)
            longest = np.zeros(texts, np.int64)
            np.maximum.at(longest, text[long], repeat[long])
            columns = [total, word_chars, per_text(_SYMBOL[data], offsets), dup_lines,
                       per_text(_covered(short, repeat[short], n), at), per_text(_covered(long, repeat[long], n), at), longest]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(first, texts), *(pa.array(np.asarray(c, np.int64)) for c in columns)],
                ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_long_repeat_words",
                 "longest_repeat"])


def repetition_rules(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Word counts, repetition measures and a verdict for each row of ``docs``.

    Words are runs of anything but ASCII white space. ``n_repeat_words`` counts words in three-word windows that the
    text holds twice or more; ``n_long_repeat_words`` those in the union of its repeated sequences of ``LONG_REPEAT``
    words or more; ``longest_repeat`` is the longest of these. ``base_failed`` marks texts of fewer than ``MIN_WORDS``
    words or with more than half of them in repeated windows. Others are ``kept`` unless long repeats cover more than
    ``MAX_COVERED`` of the words or one is longer than ``MAX_REPEAT`` words. NULL and empty texts have no words, so they
    fail. Repeated rows give repeated results; other columns are ignored.
    """
    found = docs.select(F.col(id_column).cast("long"), F.col(text_column).cast("string")).mapInArrow(
        _measure, "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
                  "n_long_repeat_words long, longest_repeat long")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_WINDOW_PERCENT * F.col("n_words"))
    good = (F.col("n_long_repeat_words") <= MAX_COVERED * F.col("n_words")) & (F.col("longest_repeat") <= MAX_REPEAT)
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                        failed.alias("base_failed"), (~failed & good).alias("kept"), "n_long_repeat_words", "longest_repeat")
