"""Removal of byte strings that documents repeat from documents of smaller id, by a hash-compared suffix sort.

A byte goes if a string of ``LENGTH`` bytes covers it that also starts in a document of smaller id. Comparing the
suffixes of a whole corpus in one sort would move every byte many times. So the sort runs where it decides something:

1. Texts are cut into *runs*: neighbouring windows of ``LENGTH`` bytes that share their smallest ``ANCHOR``-byte hash.
   Equal windows always get the same anchor, so runs can be compared anchor by anchor. Only hashes travel.
2. A run whose whole content, by 64-bit hash and length, also stands in a smaller document is settled. Contents that share an anchor but differ
   (where a repeated passage begins or ends) are *open*; one copy of each travels as text.
3. The windows of open contents are suffix-sorted: prefix polynomial hashes and a binary search give the common
   extension of two suffixes, which a mergesort uses as its comparison. Equal neighbours are verified byte by byte.

Texts travel as compressed *blocks* of some megabytes; each exchange answers a block with one flag per question.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityblotter.llm.textarrays import U, byte_prefix_hashes, mix, powers, span_hashes, text_chunks
from cityblotter.session import materialize

LENGTH = 50
ANCHOR = 24
BLOCK_BYTES = 1 << 21
BUCKET_BYTES = 1 << 22
CROWDED = 256
SORT_BYTES = 1 << 20
NO_ID = np.iinfo(np.int64).max
ELSEWHERE, OPEN, HOT = 1, 2, 4


def _packed(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _unpacked(rows: pa.Scalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(rows.as_buffer()).read_next_batch()


def _squeeze(*columns: tuple[np.ndarray, int]) -> bytes:
    """Integer arrays as compressed bytes, each cut to its lowest ``width`` bytes and stored byte plane by plane."""
    return pa.compress(b"".join(np.ascontiguousarray(a).view(np.uint8).reshape(len(a), 8)[:, :w].T.tobytes()
                                for a, w in columns), "zstd", asbytes=True)


def _unsqueeze(data: bytes, n: int, *widths: int) -> list[np.ndarray]:
    raw = np.frombuffer(pa.decompress(data, n * sum(widths), "zstd", asbytes=True), np.uint8).reshape(sum(widths), n)
    out = []
    for w in widths:
        full = np.zeros((n, 8), np.uint8)
        full[:, :w], raw = raw[:w].T, raw[w:]
        out.append(full.view(np.uint64).reshape(n))
    return out


def _make_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(block, n_bytes, rows): whole input rows, all columns, in compressed groups of about ``BLOCK_BYTES``.

    The first column is the id, the second the text.
    """
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        for first, data, offsets in text_chunks(batch.column(1), BLOCK_BYTES):
            part = batch.slice(first, len(offsets) - 1)
            yield pa.RecordBatch.from_arrays([pa.array([number]), pa.array([len(data)]),
                                              pa.array([_packed(part)], pa.binary())], ["block", "n_bytes", "rows"])
            number += 1


class _Runs:
    """The runs of one block and its *entries*, the distinct contents among them, in an order that any rerun repeats."""

    def __init__(self, batch: pa.RecordBatch, buckets: int):
        ids = batch.column(0).fill_null(NO_ID).to_numpy(zero_copy_only=False)
        (_, self.data, self.offsets), = text_chunks(batch.column(1), 1 << 62)
        self.prefix = byte_prefix_hashes(self.data)
        empty = np.zeros(0, np.int64)
        self.start = self.end = self.doc = self.entry = self.holder = self.bucket = empty
        self.ids, self.anchor, self.content = ids, empty.view(U), empty.view(U)
        if len(self.data) < LENGTH:
            return
        every = len(self.data) - ANCHOR + 1
        low, width, span = span_hashes(self.prefix, slice(every), slice(ANCHOR, every + ANCHOR)), 1, LENGTH - ANCHOR + 1
        while width * 2 <= span:
            low, width = np.minimum(low[:-width], low[width:]), width * 2
        if width < span:
            low = np.minimum(low[:len(low) - (span - width)], low[span - width:])
        new = np.ones(len(low), bool)
        new[1:] = low[1:] != low[:-1]
        new[self.offsets[:-1][self.offsets[:-1] < len(low)]] = True
        start = np.flatnonzero(new)
        doc = np.searchsorted(self.offsets, start, "right") - 1
        end = np.minimum(np.append(start[1:], len(low)), self.offsets[doc + 1] - LENGTH + 1)
        whole = end > start
        start, end, doc = start[whole], end[whole], doc[whole]
        anchor = mix(low[start])
        content = span_hashes(self.prefix, start, end + LENGTH - 1)
        size = end - start
        bucket = (anchor >> U(40)).astype(np.int64) % buckets
        anchor &= U((1 << 40) - 1)
        order = np.lexsort((ids[doc], size, content, anchor, bucket))
        anchor, content, size, bucket = anchor[order], content[order], size[order], bucket[order]
        first = np.ones(len(order), bool)
        first[1:] = np.logical_or.reduce([x[1:] != x[:-1] for x in (anchor, content, size, bucket)])
        self.start, self.end, self.doc = start[order], end[order], doc[order]
        self.entry = np.cumsum(first) - 1
        self.holder = np.flatnonzero(first)  # the run of the smallest id that has the entry's content
        self.anchor, self.content, self.bucket = anchor[first], content[first], bucket[first]

    def holder_ids(self) -> np.ndarray:
        return self.ids[self.doc[self.holder]]

    def flags(self, answers: dict[int, bytes]) -> np.ndarray:
        """The first exchange's answer to each entry."""
        size = np.bincount(self.bucket)
        return np.concatenate([np.zeros(0, np.uint8), *(
            np.frombuffer(pa.decompress(answers[b], int(size[b]), "zstd", asbytes=True), np.uint8)
            for b in np.flatnonzero(size).tolist())])

    def open_units(self, flags: np.ndarray, buckets: int):
        """What is open: (entry, start, end, key, id) of whole runs, or of single windows where an anchor is hot, and
        which of them are sent; the others follow the one whose answer holds for them."""
        entry = np.flatnonzero((flags & (OPEN | ELSEWHERE)) == OPEN)
        start, end = self.start[self.holder[entry]], self.end[self.holder[entry]]
        key = self.anchor[entry]
        n = np.where(flags[entry] & HOT, end - start, 1)
        shift = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        entry, start, end, key, hot = (np.repeat(x, n) for x in (entry, start, end, key, (flags[entry] & HOT) > 0))
        start = start + shift
        end = np.where(hot, start + 1, end)
        key = np.where(hot, span_hashes(self.prefix, start, start + LENGTH), mix(key))
        # A block asks once for a window that several of its documents hold, for the smallest of them.
        ids = self.holder_ids()[entry]
        order = np.lexsort((start, ids, np.where(hot, 0, np.arange(len(hot)) + 1), key, key % U(buckets)))
        entry, start, end, key, ids, hot = (x[order] for x in (entry, start, end, key, ids, hot))
        asked = np.ones(len(key), bool)
        asked[1:] = ~hot[1:] | ~hot[:-1] | (key[1:] != key[:-1])
        return entry, start, end, key, ids, asked


def _ask_contents(buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, rows in zip(batch.column(0), batch.column(1)):
                runs = _Runs(_unpacked(rows), buckets)
                ids, cut = runs.holder_ids(), np.searchsorted(runs.bucket, np.arange(buckets + 1))
                used = np.flatnonzero(np.diff(cut))
                size = (runs.end - runs.start)[runs.holder]
                payload = [_squeeze((runs.anchor[a:b], 5), (runs.content[a:b], 8), (size[a:b], 8), (ids[a:b], 8))
                           for a, b in zip(cut[used], cut[used + 1])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(used), pa.array(np.full(len(used), block.as_py())), pa.array(np.diff(cut)[used]),
                     pa.array(payload, pa.binary())], ["bucket", "block", "n", "payload"])
    return run


def _answer_contents(table: pa.Table) -> pa.Table:
    """Flags for each entry of a bucket: its content stands in a smaller document; its anchor has other contents too."""
    sizes = table.column("n").to_numpy()
    parts = [_unsqueeze(p.as_py(), int(n), 5, 8, 8, 8) for p, n in zip(table.column("payload"), sizes)]
    anchor, content, size, ids = (np.concatenate(x) for x in zip(*parts))
    ids = ids.view(np.int64)
    order = np.lexsort((size, content, anchor))
    a, c, n, d = anchor[order], content[order], size[order], ids[order]
    new_anchor = np.ones(len(a), bool)
    new_anchor[1:] = a[1:] != a[:-1]
    new = new_anchor.copy()
    new[1:] |= (c[1:] != c[:-1]) | (n[1:] != n[:-1])
    kind, group = np.cumsum(new) - 1, np.cumsum(new_anchor) - 1
    smallest = np.minimum.reduceat(d, np.flatnonzero(new))
    at = np.flatnonzero(new_anchor)
    contents = np.bincount(group[new])
    is_open = (contents > 1) & (np.minimum.reduceat(d, at) < np.maximum.reduceat(d, at))
    flags = np.empty(len(a), np.uint8)
    flags[order] = (ELSEWHERE * (smallest[kind] < d) + OPEN * is_open[group] + HOT * (contents > CROWDED)[group]).astype(np.uint8)
    cut = np.concatenate([[0], np.cumsum(sizes)])
    return pa.table({"block": table.column("block"), "step": pa.array(np.zeros(len(sizes), np.int64)),
                     "bucket": table.column("bucket"),
                     "flags": pa.array([pa.compress(flags[i:j].tobytes(), "zstd", asbytes=True)
                                        for i, j in zip(cut[:-1], cut[1:])], pa.binary())})


def _answers(table: pa.Table, step: int) -> dict[int, bytes]:
    steps, buckets = table.column("step").to_pylist(), table.column("bucket").to_pylist()
    return {b: f for s, b, f in zip(steps, buckets, table.column("flags").to_pylist()) if s == step}


def _ask_windows(buckets: int):
    schema = pa.schema([("bucket", pa.int64()), ("block", pa.int64()), ("n", pa.int64()), ("payload", pa.binary()),
                        ("texts", pa.binary()), ("n_bytes", pa.int64())])

    def run(block: pa.Table, answers: pa.Table) -> pa.Table:
        if not len(block):
            return schema.empty_table()
        runs = _Runs(_unpacked(block.column("rows")[0]), buckets)
        _, start, end, key, ids, asked = runs.open_units(runs.flags(_answers(answers, 0)), buckets)
        start, end, key, ids = (x[asked] for x in (start, end, key, ids))
        size, rows = end - start, []
        cut = np.searchsorted((key % U(buckets)).astype(np.int64), np.arange(buckets + 1))
        for b in np.flatnonzero(np.diff(cut)).tolist():
            i, j = int(cut[b]), int(cut[b + 1])
            n = size[i:j] + LENGTH - 1
            at = _spans(start[i:j], n)
            rows.append((b, block.column("block")[0].as_py(), j - i, _squeeze((key[i:j], 8), (ids[i:j], 8), (size[i:j], 8)),
                         pa.compress(runs.data[at].tobytes(), "zstd", asbytes=True), int(n.sum())))
        return pa.table([pa.array(x, f.type) for x, f in zip(zip(*rows), schema)], schema=schema) if rows else schema.empty_table()
    return run


class SuffixOrder:
    """Lexicographic order of fixed-length suffixes of some bytes, compared through prefix hashes."""

    def __init__(self, data: np.ndarray, length: int = LENGTH):
        self.data, self.length = data, length
        self.prefix, self.power = byte_prefix_hashes(data), powers(len(data) + 1)[0]

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the common extension of suffixes ``a`` and ``b``, by binary search over hashed prefixes."""
        low, high = np.zeros(len(a), np.int64), np.full(len(a), self.length)
        ha, hb, pa_, pb = self.prefix[a], self.prefix[b], self.power[a], self.power[b]
        for _ in range(self.length.bit_length()):
            middle = (low + high + 1) >> 1
            same = (self.prefix[a + middle] - ha) * pb == (self.prefix[b + middle] - hb) * pa_
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low

    def before(self, a: np.ndarray, b: np.ndarray, or_equal: np.ndarray) -> np.ndarray:
        """Whether suffix ``a`` stands before ``b``; equal ones do where ``or_equal``."""
        n = self.common(a, b)
        at = np.minimum(n, self.length - 1)
        return np.where(n == self.length, or_equal, self.data[a + at] < self.data[b + at])

    def sort(self, start: np.ndarray, group: np.ndarray) -> np.ndarray:
        """Order that sorts suffixes within each group.

        A first pass sorts by the leading eight bytes; a mergesort then merges the runs of all that still tie at once.
        """
        lead = self.words(start)[0].byteswap()
        order = np.lexsort((lead, group))
        g, lead = group[order], lead[order]
        first = np.flatnonzero(np.append(True, (g[1:] != g[:-1]) | (lead[1:] != lead[:-1]))) if len(g) else np.zeros(0, np.int64)
        size = np.diff(np.append(first, len(g)))
        base, size = np.repeat(first, size), np.repeat(size, size)
        width = 1
        while (live := np.flatnonzero(size > width)).size:
            origin, rank = base[live], live - base[live]
            own = rank // width
            left = own % 2 == 0
            other = np.minimum((own ^ 1) * width, size[live])
            low, high = np.zeros(len(live), np.int64), np.minimum(other + width, size[live]) - other
            me = start[order[live]]
            while (busy := np.flatnonzero(low < high)).size:
                middle = (low[busy] + high[busy]) >> 1
                them = start[order[origin[busy] + other[busy] + middle]]
                less = self.before(them, me[busy], ~left[busy])
                low[busy] = np.where(less, middle + 1, low[busy])
                high[busy] = np.where(less, high[busy], middle)
            merged = order.copy()
            merged[origin + own // 2 * 2 * width + rank % width + low] = order[live]
            order, width = merged, width * 2
        return order

    def words(self, start: np.ndarray) -> list[np.ndarray]:
        """The bytes of each suffix as 64-bit words, the last two overlapping if need be."""
        word = np.ndarray((len(self.data) - 7,), "<u8", self.data.tobytes(), strides=(1,))
        return [word[start + i] for i in [*range(0, self.length - 7, 8), self.length - 8]]


def repeated_windows(data: np.ndarray, start: np.ndarray, group: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Whether each window of ``data`` also stands in a smaller ``doc`` of its group."""
    suffixes = SuffixOrder(data)
    order = suffixes.sort(start, group)
    s, g = start[order], group[order]
    same = np.zeros(len(s), bool)
    near = np.flatnonzero(g[1:] == g[:-1])
    same[near + 1] = suffixes.common(s[near], s[near + 1]) == LENGTH
    at = np.flatnonzero(same)
    if any((x != y).any() for x, y in zip(suffixes.words(s[at]), suffixes.words(s[at - 1]))):
        # Two different strings have one hash: order these windows by the bytes themselves.
        order = np.lexsort((*suffixes.words(start), group))
        columns = [*suffixes.words(start[order]), group[order]]
        same = np.append(False, np.logical_and.reduce([x[1:] == x[:-1] for x in columns]))
    d, head = doc[order], np.flatnonzero(~same)
    smallest = np.repeat(np.minimum.reduceat(d, head), np.diff(np.append(head, len(d))))
    repeated = np.empty(len(d), np.uint8)
    repeated[order] = smallest < d
    return repeated


def _spans(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """All places of the spans that begin at ``start``, one span after the other."""
    return np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())


def _answer_windows(table: pa.Table) -> pa.Table:
    """For each window of a bucket's contents, whether it also stands in a document of smaller id."""
    sizes = table.column("n").to_numpy()
    parts = [_unsqueeze(p.as_py(), int(n), 8, 8, 8) for p, n in zip(table.column("payload"), sizes)]
    key, ids, count = (np.concatenate(x) for x in zip(*parts))
    count, ids = count.astype(np.int64), ids.view(np.int64)
    data = np.frombuffer(b"".join(pa.decompress(t.as_py(), n, "zstd", asbytes=True) for t, n in
                                  zip(table.column("texts"), table.column("n_bytes").to_pylist())), np.uint8)
    length = count + LENGTH - 1
    text_at, flag_at = np.cumsum(length) - length, np.cumsum(count) - count
    repeated = np.empty(count.sum(), np.uint8)
    # Contents are only compared under one key, so some keys at a time keep memory small.
    order = np.argsort(key, kind="stable")
    new = np.flatnonzero(np.append(True, key[order][1:] != key[order][:-1]))
    held = np.cumsum(length[order])[np.append(new[1:], len(order)) - 1]
    cuts = np.append(new[1:], len(order))[np.append(np.flatnonzero(np.diff(held // SORT_BYTES)), len(new) - 1)]
    for units in np.split(order, cuts[:-1]):
        n, begin = count[units], np.cumsum(length[units]) - length[units]
        repeated[_spans(flag_at[units], n)] = repeated_windows(
            data[_spans(text_at[units], length[units])], _spans(begin, n),
            np.repeat(np.unique(key[units], return_inverse=True)[1], n), np.repeat(ids[units], n))
    cut = np.append(0, np.cumsum(count))[np.append(0, np.cumsum(sizes))]
    return pa.table({"block": table.column("block"), "step": pa.array(np.ones(len(sizes), np.int64)),
                     "bucket": table.column("bucket"),
                     "flags": pa.array([pa.compress(repeated[i:j].tobytes(), "zstd", asbytes=True)
                                        for i, j in zip(cut[:-1], cut[1:])], pa.binary())})


def _removed(runs: _Runs, answers: pa.Table, buckets: int) -> np.ndarray:
    """Which bytes of a block go."""
    repeated = np.zeros(len(runs.data) + 1, np.int32)
    if len(runs.start):
        flags = runs.flags(_answers(answers, 0))
        whole = ((flags & ELSEWHERE) > 0)[runs.entry] | (runs.ids[runs.doc] > runs.holder_ids()[runs.entry])
        begin, stop = [runs.start[whole]], [runs.end[whole] + LENGTH - 1]
        entry, start, end, key, ids, asked = runs.open_units(flags, buckets)
        if len(entry):
            given, size = _answers(answers, 1), end - start
            n = np.bincount((key[asked] % U(buckets)).astype(np.int64), size[asked]).astype(np.int64)
            bits = np.concatenate([np.frombuffer(pa.decompress(given[b], int(n[b]), "zstd", asbytes=True), np.uint8)
                                   for b in np.flatnonzero(n).tolist()])
            leader = np.flatnonzero(asked)[np.cumsum(asked) - 1]
            first = (np.cumsum(size * asked) - size)[leader]
            bits = bits[_spans(first, size)] | np.repeat(ids > ids[leader], size)
            window = _spans(start, size)[bits > 0]
            of = np.repeat(entry, size)[bits > 0]
            step = window - runs.start[runs.holder[of]]
            # Every run of the block that has the entry's content gets the same answer.
            copies = np.bincount(runs.entry)[of]
            at = runs.start[_spans(runs.holder[of], copies)] + np.repeat(step, copies)
            begin.append(at)
            stop.append(at + LENGTH)
        n = len(repeated)
        repeated = np.bincount(np.concatenate(begin), minlength=n) - np.bincount(np.concatenate(stop), minlength=n)
    return np.cumsum(repeated[:-1]) > 0


def _finish(buckets: int, cleaned: bool):
    def run(block: pa.Table, answers: pa.Table) -> pa.Table:
        batch = _unpacked(block.column("rows")[0])
        runs = _Runs(batch, buckets)
        gone = _removed(runs, answers, buckets)
        kept, at = runs.data[~gone].tobytes(), np.zeros(len(gone) + 1, np.int64)
        np.cumsum(~gone, out=at[1:])
        cut = at[runs.offsets].tolist()
        kept = [kept[i:j] for i, j in zip(cut[:-1], cut[1:])]
        if cleaned:
            texts = [None if old is None else new.decode("utf-8", "ignore")
                     for old, new in zip(batch.column(1).is_valid().to_pylist(), kept)]
            texts = [t if v else None for t, v in zip(texts, batch.column(1).is_valid().to_pylist())]
            return pa.Table.from_batches([batch]).set_column(1, batch.schema.names[1], pa.array(texts, pa.string()))
        first = np.zeros(len(gone) + 1, bool)
        first[runs.offsets] = True
        head = gone.copy()
        head[1:] &= ~gone[:-1] | first[1:-1]
        spans = np.concatenate([[0], np.cumsum(head)])[runs.offsets]
        total = np.diff(runs.offsets)
        return pa.table({"doc_id": batch.column(0), "n_bytes": pa.array(total), "n_removed": pa.array(total - np.diff(cut)),
                         "n_spans": pa.array(np.diff(spans)), "kept": pa.array(kept, pa.binary())})
    return run


def _deduplicate(spark: SparkSession, docs: DataFrame, cleaned: bool) -> DataFrame:
    blocks = materialize(spark, docs.mapInArrow(_make_blocks, "block long, n_bytes long, rows binary"), "text-blocks")
    size = blocks.agg(F.sum("n_bytes")).first()[0] or 0
    buckets = size // BUCKET_BYTES + 8
    asked = blocks.select("block", "rows").mapInArrow(
        _ask_contents(buckets), "bucket long, block long, n long, payload binary")
    answer = "block long, step long, bucket long, flags binary"
    first = materialize(spark, asked.groupBy("bucket").applyInArrow(_answer_contents, answer), "content-answers")
    rows = blocks.select("block", "rows")
    asked = rows.groupBy("block").cogroup(first.groupBy("block")).applyInArrow(
        _ask_windows(buckets), "bucket long, block long, n long, payload binary, texts binary, n_bytes long")
    second = materialize(spark, asked.groupBy("bucket").applyInArrow(_answer_windows, answer), "window-answers")
    out = docs.schema if cleaned else "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    return rows.groupBy("block").cogroup(first.union(second).groupBy("block")).applyInArrow(_finish(buckets, cleaned), out)


def find_repeated_text(spark: SparkSession, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """What is left of each text without the strings it shares with documents of smaller id.

    Returns one row per input row: ``doc_id``, ``n_bytes`` (UTF-8), ``n_removed``, ``n_spans`` (maximal removed runs) and
    ``kept`` (the remaining bytes, joined). Matches never cross documents and are judged on the input, not on what is
    left. NULL texts count as empty; texts shorter than a match stay whole. Rows that share an id don't remove each
    other's text; a NULL id comes after all others. Other columns of ``docs`` are ignored.
    """
    return _deduplicate(spark, docs.select(F.col(id_column).cast("long"), F.col(text_column).cast("string")), False)


def remove_repeated_text(spark: SparkSession, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with its columns and rows, the texts without what :func:`find_repeated_text` removes.

    Characters of which only some bytes are left go too. NULL texts stay NULL.
    """
    rest = [F.col(c) for c in docs.columns if c not in (id_column, text_column)]
    parts = docs.select(F.col(id_column).cast("long"), F.col(text_column).cast("string"), *rest)
    return _deduplicate(spark, parts, True).select(*docs.columns)
