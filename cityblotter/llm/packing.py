"""Packing of tokenized documents into training sequences by minimum bin slack."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityblotter.llm.tokens import VOCABULARY, runs_of_texts, shared_encoder
from cityblotter.session import materialize

CAPACITY = 2048
END_ID = 1
LOT = 20_000


def closest_fill(counts: np.ndarray, room: int) -> dict[int, int]:
    """How many pieces of each length to take so that their sum comes closest to ``room`` without passing it.

    ``counts[n]`` is the number of pieces of length ``n``. Bit ``s`` of a whole number says whether the sum ``s`` can be
    reached; adding a length shifts it. The sums known before each length was added lead back from the best one.
    """
    mask, reach, steps = (1 << (room + 1)) - 1, 1, []
    for n in np.flatnonzero(counts[:room + 1])[::-1].tolist():
        steps.append((n, reach))
        grown = reach
        for _ in range(min(int(counts[n]), room // n)):
            grown |= (grown << n) & mask
        reach = grown
        if reach >> room:
            break
    best, taken = reach.bit_length() - 1, {}
    for n, before in reversed(steps):
        while not before >> best & 1:
            best -= n
            taken[n] = taken.get(n, 0) + 1
    return taken


def fill_windows(lengths: np.ndarray, capacity: int = CAPACITY) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of each piece. The longest piece left opens a sequence, the closest fill completes it."""
    order = np.argsort(lengths, kind="stable")
    counts = np.bincount(lengths, minlength=capacity + 1)
    end = np.cumsum(counts)  # pieces of length n not yet placed end at end[n] in order
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    number, longest = 0, capacity
    while True:
        while longest and not counts[longest]:
            longest -= 1
        if not longest:
            return sequence, offset
        counts[longest] -= 1
        taken = closest_fill(counts, capacity - longest)
        counts[longest] += 1
        taken[longest] = taken.get(longest, 0) + 1
        # The same choice stays good while there are pieces for it.
        for _ in range(min(int(counts[n]) // k for n, k in taken.items())):
            at = 0
            for n, k in sorted(taken.items(), reverse=True):
                for piece in order[end[n] - k:end[n]].tolist():
                    sequence[piece], offset[piece] = number, at
                    at += n
                end[n] -= k
                counts[n] -= k
            number += 1


def _pieces(path: str):
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()),
                        ("doc_tokens", pa.int64()), ("number", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, number = shared_encoder(path), TaskContext.get().partitionId() << 32
        end = np.array([END_ID], "<u4").tobytes()
        for batch in batches:
            for first, texts in runs_of_texts(batch.column(1)):
                rows = []
                words, word, begin, known = encoder.encode(texts)
                size = np.diff(begin)[word]
                stop = np.append(0, np.cumsum(size))
                found = known[np.repeat(begin[word] - stop[:-1], size) + np.arange(stop[-1])]
                cut = stop[words].tolist()
                for doc, i, j in zip(batch.column(0).slice(first, len(texts)).to_pylist(), cut, cut[1:]):
                    ids = found[i:j].tobytes() + end
                    for at in range(0, len(ids), 4 * CAPACITY):
                        piece = ids[at:at + 4 * CAPACITY]
                        rows.append((doc, at // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4, number))
                        number += 1
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
    return run


def _pack_lot(lot: pa.Table) -> pa.Table:
    lot = lot.sort_by("number")
    sequence, offset = fill_windows(lot.column("length").to_numpy())
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
    return (lot.select(names).append_column("sequence_id", pa.array(sequence + (lot.column("lot")[0].as_py() << 32)))
            .append_column("offset", pa.array(offset)))


def pack_documents(spark: SparkSession, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   vocabulary: str = VOCABULARY) -> DataFrame:
    """Lay all documents' token ids, each ended by id 1, into sequences of at most 2048 ids with little padding.

    A document longer than a sequence fills whole ones by itself; its rest and all shorter documents stay in one piece
    each and are packed in lots of about 20,000, so only the last sequences of a lot have room left. Returns a row per
    piece: ``doc_id``, ``start`` (ids of the document before it), ``length``, ``ids_crc32`` of its ids as little-endian
    unsigned 32-bit numbers, ``doc_tokens`` with the end id, ``sequence_id`` and ``offset`` in the sequence.
    NULL and empty texts give the end id alone. Repeated rows are packed as often as they occur; NULL ids stay NULL.
    Other columns of ``docs`` are ignored.
    """
    pieces = materialize(spark, docs.select(F.col(id_column).cast("long"), F.col(text_column).cast("string")).mapInArrow(
        _pieces(vocabulary),
        "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, number long"), "token-pieces")
    full = pieces.filter(F.col("length") == CAPACITY).withColumns(
        {"sequence_id": -1 - F.col("number"), "offset": F.lit(0).cast("long")}).drop("number")
    short = pieces.filter(F.col("length") < CAPACITY)
    lots = short.count() // LOT + 1
    packed = short.withColumn("lot", F.pmod(F.xxhash64("number"), F.lit(lots))).groupBy("lot").applyInArrow(
        _pack_lot, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")
    return full.unionByName(packed)
