"""Exact similarity join of documents on their word shingles (Jaccard), with token-combination prefixes.

Every document becomes the set of its distinct word shingles. The join finds all pairs of sets whose Jaccard
similarity reaches a threshold and groups documents that are reachable through such pairs.

How pairs are found without comparing everything:

* **Token classes.** Shingles that stand in many documents form the *frequent* class, all others the *rare* one.
  The class is counted over all documents; its size is bounded (``FREQUENT_LIMIT``) at any corpus size, so it can be
  broadcast. A wrong guess costs time, never a pair.
* **Extended prefixes.** Shingles are ordered rare first, then frequent. If a set may lose ``t`` elements to a
  partner, any ``t + 1`` of its signatures that one lost element each can destroy contain one that both share. A rare
  shingle is such a signature by itself. Frequent ones are dealt into small classes and every two of one class form
  a signature; a class of ``c`` shingles then survives ``c - 1`` losses, so the prefix grows by one per class.
* **Verification.** Candidate pairs pass a size test and a bitmap bound on the symmetric difference (both exact
  filters), then their whole sets are intersected.

Large signature groups are first compared with a few members each. What then is outside of the component that holds most of
its group is compared with more members of that one. Only members that are still in different components are compared in
full, so that a large group of near copies doesn't cost all of its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cityblotter.llm.textarrays import U, mix, shingle_hashes, text_chunks
from cityblotter.operators.components import connected_components
from cityblotter.session import materialize

FREQUENT_LIMIT = 1_000_000
LEAST_FREQUENT = 20
BITMAP_WORDS = 16
LARGE_GROUP = 64
PIVOTS = 6
MORE_PIVOTS = 24
BROADCAST_IDS = 500_000


def _sets(column: pa.Array, size: int, chunk_bytes: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """(first text, sorted distinct shingles per text, text of each, offsets) for runs of texts."""
    for first, data, offsets in text_chunks(column, chunk_bytes):
        token, at = shingle_hashes(data, offsets, size)
        n = len(at) - 1
        text = np.repeat(np.arange(n, dtype=np.uint16 if n < 65536 else np.int64), np.diff(at))
        order = np.argsort(token)
        order = order[np.argsort(text[order], kind="stable")]
        token, text = token[order], text[order]
        keep = np.ones(len(token), bool)
        keep[1:] = (token[1:] != token[:-1]) | (text[1:] != text[:-1])
        token, text = token[keep], text[keep]
        yield first, token, text, np.searchsorted(text, np.arange(n + 1))


def _sums(values: np.ndarray, at: np.ndarray) -> np.ndarray:
    total = np.zeros(len(values) + 1, values.dtype)
    np.cumsum(values, out=total[1:])
    return total[at[1:]] - total[at[:-1]]


def _set_keys(token: np.ndarray, at: np.ndarray) -> np.ndarray:
    """A 64-bit key of each set, the same for equal sets."""
    return mix(_sums(mix(token ^ U(0x5851F42D4C957F2D)), at) + np.diff(at).astype(U)).view(np.int64)


def _repeated(parts: list[np.ndarray]) -> tuple[int, np.ndarray, np.ndarray]:
    """(number of all values, values that stand in ``parts`` more than once, how often each does); empties ``parts``.

    Sorts one copy in place, as most values are single and further arrays of their length would take most of a task's memory.
    """
    value = np.concatenate(parts)
    parts.clear()
    value.sort()
    same = np.zeros(len(value) + 1, np.int8)
    np.equal(value[1:], value[:-1], out=same[1:-1].view(bool))
    begin, end = np.flatnonzero(same[1:] > same[:-1]), np.flatnonzero(same[1:] < same[:-1])
    return len(value), value[begin], end - begin + 1


def _local_counts(size: int):
    """Shingles that several different sets of one partition hold, with their number, and a total under token NULL."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def report(parts: list[np.ndarray]) -> pa.RecordBatch:
            total, token, n = _repeated(parts)
            return pa.RecordBatch.from_arrays(
                [pa.concat_arrays([pa.nulls(1, pa.int64()), pa.array(token.view(np.int64))]),
                 pa.array(np.append(total, n), pa.int64())], ["token", "n"])

        seen: set[int] = set()
        parts, held = [], 0
        for batch in batches:
            for _, token, text, at in _sets(batch.column(0), size, 1 << 21):
                key = _set_keys(token, at)
                new = np.array([k not in seen and not seen.add(k) for k in key.tolist()], bool)
                parts.append(token[new[text.astype(np.int64)]])
                held += len(parts[-1])
                if held > 6_000_000:
                    yield report(parts)
                    held = 0
                    seen.clear()
        if parts:
            yield report(parts)
    return run


def frequent_shingles(spark: SparkSession, docs: DataFrame, text: str, size: int) -> np.ndarray:
    """Sorted shingles that stand in very many different documents, never more than ``FREQUENT_LIMIT``."""
    counts = materialize(spark, docs.select(F.col(text)).mapInArrow(_local_counts(size), "token long, n long")
                         .groupBy("token").agg(F.sum("n").alias("n")), "shingle-counts")
    total = counts.filter("token IS NULL").agg(F.sum("n")).first()[0] or 0
    # No more than the limit can stand in ``most`` documents. Fewer documents will do for as long as the limit holds.
    most = max(LEAST_FREQUENT, total // FREQUENT_LIMIT + 1)
    least, held = most, 0
    for row in (counts.filter("token IS NOT NULL").filter(F.col("n") >= LEAST_FREQUENT)
                .groupBy(F.least("n", F.lit(most)).alias("n")).agg(F.count("*").alias("shingles")).orderBy(F.desc("n")).collect()):
        held += row["shingles"]
        if held > FREQUENT_LIMIT:
            break
        least = row["n"]
    table = counts.filter("token IS NOT NULL").filter(F.col("n") >= least).select("token").toArrow()
    return np.sort(table.column(0).to_numpy().view(np.uint64))


def _allowed_loss(n, percent: int):
    """How many elements of a set of ``n`` a partner may lack."""
    return n - (percent * n + 99) // 100


def signatures(token: np.ndarray, frequent: np.ndarray, percent: int) -> np.ndarray:
    """Signatures of one set, given as sorted shingles and a mask of the frequent ones."""
    n = len(token)
    need = _allowed_loss(n, percent) + 1
    rare = token[~frequent][:need]
    if len(rare) == need or n < 2 and percent > 50:
        return rare
    need -= len(rare)
    common = token[frequent]
    found = [rare]
    # Partners of other sizes must deal their shingles alike, so a set signs for each size level a pair may have.
    for level in range(n.bit_length(), (100 * n // percent).bit_length() + 1):
        classes = max(1, (1 << level) // 16)
        if (percent * (1 << level - 1) + 99) // 100 <= classes:
            # A pair of this level may share no two shingles of one class, so single ones have to do.
            found.append(common[:need])
            continue
        kind = (mix(common ^ U(0x2545F4914F6CDD1D)) % U(classes)).astype(np.int64)
        repeated = np.ones(len(common), bool)
        repeated[np.unique(kind, return_index=True)[1]] = False
        end = int(np.searchsorted(np.cumsum(repeated), need)) + 1
        order = np.argsort(kind[:end], kind="stable")
        t, k = common[:end][order], kind[:end][order]
        for step in range(1, int(np.bincount(k).max(initial=0))):
            same = k[step:] == k[:-step]
            found.append(mix((mix(t[:-step]) * U(3) + mix(t[step:])) ^ U(level))[same])
    return np.concatenate(found)


def _profiles(size: int, percent: int, frequent):
    schema = pa.schema([("doc_id", pa.int64()), ("node", pa.int64()), ("n", pa.int64()),
                        ("bits", pa.list_(pa.int64())), ("signs", pa.list_(pa.int64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = frequent.value
        signed: set[int] = set()
        for batch in batches:
            for first, token, text, at in _sets(batch.column(1), size, 1 << 21):
                n = len(at) - 1
                place = np.searchsorted(common, token)
                hit = common[np.minimum(place, len(common) - 1)] == token if len(common) else np.zeros(len(token), bool)
                sizes = np.diff(at)
                words = _bitmap_words(sizes)
                begin = np.concatenate([[0], np.cumsum(words)])
                bit = (mix(token) >> U(20)).astype(np.int64) % (64 * words)[text]
                odd = np.bincount(64 * begin[text] + bit, minlength=64 * begin[-1]) & 1
                bits = np.packbits(odd.astype(np.uint8)).view(np.int64)
                node = _set_keys(token, at)
                # Exact copies are one node, which signs once for all its rows of this task.
                signs = [signatures(token[a:b], hit[a:b], percent) if k not in signed and not signed.add(k) else token[:0]
                         for k, a, b in zip(node.tolist(), at[:-1], at[1:])]
                ends = np.concatenate([[0], np.cumsum([len(s) for s in signs])]).astype(np.int32)
                flat = np.concatenate(signs) if signs else np.zeros(0, U)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, n), pa.array(node), pa.array(sizes.astype(np.int64)),
                     pa.ListArray.from_arrays(pa.array(begin.astype(np.int32)), pa.array(bits)),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(flat.view(np.int64)))], schema=schema)
    return run


def _bitmap_words(sizes: np.ndarray) -> np.ndarray:
    """64-bit words in a set's bitmap: a power of two that leaves at least one bit for each element."""
    return BITMAP_WORDS << np.ceil(np.log2(np.maximum(sizes / (64 * BITMAP_WORDS), 1))).astype(np.int64)


def _whole_sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, token, _, at in _sets(batch.column(0), size, 1 << 21):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(_set_keys(token, at)),
                     pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array(token.view(np.int64)))],
                    ["node", "tokens"])
    return run


def _similar_sizes(percent: int):
    return 100 * F.least("a.n", "b.n") >= percent * F.greatest("a.n", "b.n")


def _may_match(percent: int):
    """Size and bitmap tests of a pair (a, b); both only reject pairs that can't reach the threshold."""
    xor = lambda x, y: x.bitwiseXOR(y)
    # A larger bitmap folds to half its size, as bits are dealt by the rest of a division by a power of two.
    words = F.least(F.size("a.bits"), F.size("b.bits"))
    a, b = (F.when(F.size(x) > words, F.zip_with(F.slice(x, 1, words), F.slice(x, words + 1, words), xor)).otherwise(F.col(x))
            for x in ("a.bits", "b.bits"))
    apart = F.aggregate(F.zip_with(a, b, xor), F.lit(0), lambda s, x: s + F.bit_count(x))
    return _similar_sizes(percent) & ((100 + percent) * apart <= (100 - percent) * (F.col("a.n") + F.col("b.n")))


def _bit_columns(percent: int):
    """The bitmap as plain columns, which compile to much faster code than an array.

    Sets that outgrow it are marked. They, and all that are similar to them in size, keep their bitmaps as arrays too.
    """
    least = 64 * BITMAP_WORDS * percent // 100
    return [*(F.coalesce(F.col("bits")[i], F.lit(0)).alias(f"bits{i}") for i in range(BITMAP_WORDS)),
            (F.size("bits") > BITMAP_WORDS).alias("larger"), F.when(F.col("n") >= least, F.col("bits")).alias("bits")]


def _may_match_plain(percent: int):
    """Like ``_may_match`` for rows with ``_bit_columns``."""
    apart = sum((F.bit_count(F.col(f"a.bits{i}").bitwiseXOR(F.col(f"b.bits{i}"))) for i in range(BITMAP_WORDS)), F.lit(0))
    return _similar_sizes(percent) & F.when(F.col("a.larger") | F.col("b.larger"), _may_match(percent)).otherwise(
        (100 + percent) * apart <= (100 - percent) * (F.col("a.n") + F.col("b.n")))


def shingle_components(spark: SparkSession, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                       shingle_words: int = 5, percent: int = 75) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` / 100 or more.

    Returns one row per input row: ``doc_id``, ``n_shingles`` (size of its set) and ``component_id``, the smallest id
    reachable through such pairs, the document's own included. Words are runs of anything but ASCII white space, in
    lower case for A-Z. A text of fewer words than a shingle has its whole word sequence as its one shingle. NULL,
    empty and blank texts have no shingles and are linked with nothing. Repeated rows give repeated rows; rows of one
    id with different texts are compared like others. A NULL id stays NULL and its row is in a component of its own
    unless linked. Other columns of ``docs`` are ignored.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    frequent = spark.sparkContext.broadcast(frequent_shingles(spark, docs, "text", shingle_words))
    profiles = materialize(spark, docs.mapInArrow(
        _profiles(shingle_words, percent, frequent),
        "doc_id long, node long, n long, bits array<long>, signs array<long>"), "shingle-profiles")
    nodes = materialize(spark, profiles.filter("n > 0").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.min("n").alias("n"), F.first("bits").alias("bits")), "shingle-sets")

    signed = profiles.select(F.explode("signs").alias("sign"), "node", "n")
    group = Window.partitionBy("sign")
    members = materialize(spark, signed.withColumns({
        "first": F.min("node").over(group), "last": F.max("node").over(group), "members": F.count("*").over(group)})
        .filter("first < last").drop("first", "last").distinct(), "shared-signatures")

    def matches(pairs: DataFrame) -> DataFrame:
        """Of candidate pairs (x, y) of sets, those that reach the threshold."""
        pairs = materialize(spark, pairs.distinct(), "candidates")
        sides = nodes
        if pairs.count() <= BROADCAST_IDS // 2:
            ends = pairs.select(F.col("x").alias("node")).union(pairs.select("y")).distinct()
            sides = nodes.join(F.broadcast(ends), "node", "left_semi")
        pairs = materialize(spark, pairs.join(sides.alias("a"), F.col("x") == F.col("a.node"))
                            .join(sides.alias("b"), F.col("y") == F.col("b.node")).filter(_may_match(percent))
                            .select("x", "y", F.col("a.doc_id").alias("i"), F.col("b.doc_id").alias("j")), "pairs")
        wanted = materialize(spark, pairs.select(F.col("i").alias("doc_id")).union(pairs.select("j")).distinct(), "wanted-documents")
        if wanted.count() <= BROADCAST_IDS:
            wanted = F.broadcast(wanted)
        sets = materialize(spark, docs.join(wanted, docs.doc_id.eqNullSafe(wanted.doc_id), "left_semi").select("text")
                           .mapInArrow(_whole_sets(shingle_words), "node long, tokens array<long>"), "shingles")
        both = (pairs.join(sets.select(F.col("node").alias("x"), F.col("tokens").alias("s")), "x")
                .join(sets.select(F.col("node").alias("y"), F.col("tokens").alias("t")), "y")
                .select("x", "y", F.size(F.array_intersect("s", "t")).alias("common"),
                        (F.size("s") + F.size("t")).alias("total")))
        return both.filter(100 * F.col("common") >= percent * (F.col("total") - F.col("common"))).select("x", "y")

    def stars(members: DataFrame, centres: DataFrame, seeds: range) -> DataFrame:
        """Pairs of each group's ``members`` with a few of its ``centres``, if similar in size; bitmaps travel only to these."""
        pivots = centres.groupBy("sign").agg(F.array_distinct(F.array(*(
            F.min_by(F.struct("node", "n"), F.xxhash64("node", F.lit(k))) for k in seeds))).alias("pivots"))
        return (members.alias("a").join(pivots, "sign").select("a.node", "a.n", F.explode("pivots").alias("b"))
                .filter((F.col("node") != F.col("b.node")) & (100 * F.least("n", "b.n") >= percent * F.greatest("n", "b.n")))
                .select(F.least("node", "b.node").alias("x"), F.greatest("node", "b.node").alias("y")))

    small = members.filter(F.col("members") <= LARGE_GROUP).select("sign", "node", "n")
    large = members.filter(F.col("members") > LARGE_GROUP).select("sign", "node", "n")
    # A large group is compared with a few of its members. They come from hashes of the sets, so groups that overlap mostly
    # choose alike, and each set is verified against all of them that it may match.
    pairs = (small.alias("a").join(small.alias("b"), (F.col("a.sign") == F.col("b.sign")) & (F.col("a.node") < F.col("b.node"))
                                   & _similar_sizes(percent))
             .select(F.col("a.node").alias("x"), F.col("b.node").alias("y")).union(stars(large, large, range(PIVOTS))))
    links = materialize(spark, matches(pairs), "links")
    groups = connected_components(spark, links, "x", "y")

    def open_groups(members: DataFrame, groups: DataFrame) -> DataFrame:
        """Members of groups that lie in several components, with the component that holds most of the group."""
        # A set stands in many groups; its component is looked up once for all of them.
        sets = members.groupBy("node").agg(F.first("n").alias("n"), F.collect_list("sign").alias("signs"))
        placed = materialize(spark, sets.join(groups, "node", "left").select(
            F.explode("signs").alias("sign"), "node", "n", F.coalesce("component", "node").alias("component")), "placed-sets")
        held = placed.groupBy("sign", "component").count().groupBy("sign").agg(
            F.max_by("component", F.struct("count", "component")).alias("main"), F.count("*").alias("components"))
        return placed.join(held.filter("components > 1").drop("components"), "sign")

    rest = materialize(spark, open_groups(large, groups), "open-groups")
    if not rest.isEmpty():
        more = stars(rest.filter("component <> main"), rest.filter("component = main"), range(PIVOTS, PIVOTS + MORE_PIVOTS))
        links = links.union(materialize(spark, matches(more), "links"))
        groups = connected_components(spark, links, "x", "y")
        rest = open_groups(rest, groups)
    rest = materialize(spark, rest.join(nodes.select("node", "bits"), "node")
                       .select("sign", "node", "component", "main", "n", *_bit_columns(percent)), "open-groups")
    if not rest.isEmpty():
        # Of two members in different components, one is outside the component that holds most of the group.
        outside = rest.filter("component <> main")
        once = (F.col("b.component") == F.col("a.main")) | (F.col("a.component") < F.col("b.component"))
        across = (outside.alias("a").join(rest.alias("b"), (F.col("a.sign") == F.col("b.sign"))
                                          & (F.col("a.component") != F.col("b.component")) & once
                                          & _may_match_plain(percent))
                  .select(F.least("a.node", "b.node").alias("x"), F.greatest("a.node", "b.node").alias("y")))
        links = links.union(materialize(spark, matches(across), "links"))
        groups = connected_components(spark, links, "x", "y")

    # The smallest document id of a component comes from all of its sets.
    placed = nodes.select("node", "doc_id").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = placed.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = placed.join(smallest, "component").select("node", "component_id")
    return (profiles.select("doc_id", "node", "n").join(named, "node", "left")
            .select("doc_id", F.col("n").alias("n_shingles"),
                    F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, **settings) -> DataFrame:
    """Keep one document, that of the smallest id, of each group of near copies; all columns stay as they are.

    Documents without words stay. Of rows that repeat both id and text one stays.
    """
    placed = materialize(spark, shingle_components(spark, docs, **settings), "near-copies")
    kept = (placed.filter(F.col("doc_id").eqNullSafe(F.col("component_id")))
            .groupBy("doc_id").agg(F.count("*").alias("copies")))
    single = docs.join(kept.filter("copies = 1").select(F.col("doc_id").alias("kept_id")),
                       F.col("doc_id").eqNullSafe(F.col("kept_id")), "left_semi")
    repeated = docs.join(kept.filter("copies > 1").select(F.col("doc_id").alias("kept_id")),
                         F.col("doc_id").eqNullSafe(F.col("kept_id")), "left_semi")
    return single.union(repeated.dropDuplicates(["doc_id", "text"]))
