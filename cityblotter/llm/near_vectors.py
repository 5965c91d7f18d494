"""Near-duplicate vectors by cosine, comparing tiles of them along their principal components.

In the basis of principal components the first dimensions hold most of what tells vectors apart. Two tiles are compared
on these first; what the remaining dimensions can add is at most the product of the vectors' remaining norms, so almost
all pairs are settled early. Pairs that may still reach the threshold are compared in full, in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityblotter.operators.components import connected_components
from cityblotter.session import materialize

TILE = 4096
STRIP = 512
SLACK = 1e-5


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _unit(x: np.ndarray) -> np.ndarray:
    x = x.astype(np.float64)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = 0
    for batch in batches:
        if len(batch):
            x = _unit(_matrix(batch.column(0)))
            total = total + x.T @ x
    if np.ndim(total):
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "value"])


def principal_basis(vectors: DataFrame, dimensions: int) -> np.ndarray:
    """Columns are the principal directions, strongest first. Any orthogonal basis gives right results, this one fast."""
    sums = (vectors.select("embedding").mapInArrow(_products, "place long, value double")
            .groupBy("place").agg(F.sum("value").alias("value")).toArrow().sort_by("place"))
    return np.linalg.eigh(sums.column("value").to_numpy().reshape(dimensions, dimensions))[1][:, ::-1].copy()


def _tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted vectors of one partition as tiles: (low, high) along the first direction, ids, copies, vectors."""
    rows = pa.Table.from_batches(list(batches)) if (batches := [b for b in batches if len(b)]) else None
    for at in range(0, len(rows) if rows else 0, TILE):
        part = rows.slice(at, TILE).combine_chunks()
        along = part.column("along").to_numpy()
        yield pa.RecordBatch.from_arrays(
            [pa.array([along.min()]), pa.array([along.max()]), pa.array([part.column("node").to_numpy().tobytes()], pa.binary()),
             pa.array([part.column("copies").to_numpy().tobytes()], pa.binary()),
             pa.array([_matrix(part.column("embedding").chunk(0)).astype(np.float64).tobytes()], pa.binary())],
            ["low", "high", "nodes", "copies", "vectors"])


def linked(a: np.ndarray, b: np.ndarray, basis: np.ndarray, threshold: float) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Pairs of rows of two tiles of unit vectors whose cosine reaches ``threshold``: (first row of a strip, i, j)."""
    cuts = [0, *sorted({max(1, basis.shape[1] // 4), max(1, basis.shape[1] // 2)}), basis.shape[1]]
    ra, rb = (x @ basis for x in (a, b))
    # After each step, the norm of what is left bounds what later dimensions can add.
    rest = [[np.sqrt(np.maximum((x[:, c:] ** 2).sum(1), 0)).astype(np.float32) for c in cuts[1:]] for x in (ra, rb)]
    ra, rb = ra.astype(np.float32), rb.astype(np.float32)
    for at in range(0, len(a), STRIP):
        rows = slice(at, at + STRIP)
        first = ra[rows, :cuts[1]] @ rb[:, :cuts[1]].T
        i, j = np.nonzero(first + rest[0][0][rows, None] * rest[1][0] >= threshold - SLACK)
        if len(i) > 0.1 * first.size:
            i, j = np.nonzero(a[rows] @ b.T >= threshold)
        else:
            known = first[i, j]
            for k in range(1, len(cuts) - 1):
                known = known + np.einsum("ij,ij->i", ra[at + i, cuts[k]:cuts[k + 1]], rb[j, cuts[k]:cuts[k + 1]])
                may = known + rest[0][k][at + i] * rest[1][k][j] >= threshold - SLACK
                i, j, known = i[may], j[may], known[may]
            sure = np.einsum("ij,ij->i", a[at + i], b[j]) >= threshold
            i, j = i[sure], j[sure]
        yield at, i, j


def _compare(basis, threshold: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        directions = basis.value
        size = len(directions)
        for batch in batches:
            for same, *cells in zip(*(c.to_pylist() for c in batch.columns)):
                (na, nb), (ca, cb) = ([np.frombuffer(x, np.int64) for x in cells[k:k + 2]] for k in (0, 2))
                a, b = (_unit(np.frombuffer(x).reshape(-1, size)) for x in cells[4:6])
                counts = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
                # The first partner of each row and the rows that share a partner connect all that the links connect.
                edges = []
                for at, i, j in linked(a, b, directions, threshold):
                    i = i + at
                    if same:
                        i, j = i[i < j], j[i < j]
                    np.add.at(counts[0], i, cb[j])
                    np.add.at(counts[1], j, ca[i])
                    head, tail = np.unique(i, return_index=True)[1], np.unique(j, return_index=True)[1]
                    keep = _spanning(i, j, np.union1d(head, tail), len(a))
                    edges.append((na[i[keep]], nb[j[keep]]))
                nodes, n = np.concatenate([na, nb]), np.concatenate(counts)
                x, y = (np.concatenate(e) for e in zip(*edges))
                nodes, n = nodes[n > 0], n[n > 0]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate([nodes, x])), pa.array(np.concatenate([nodes, y])),
                     pa.array(np.concatenate([n, np.zeros(len(x), np.int64)]))], ["x", "y", "links"])
    return run


def _spanning(i: np.ndarray, j: np.ndarray, chosen: np.ndarray, shift: int) -> np.ndarray:
    """Few of the links (i, j) that connect what all of them connect, starting from ``chosen`` ones."""
    label = np.arange(shift + int(j.max(initial=0)) + 1)
    picked, fresh = [chosen], chosen
    while len(fresh):
        u, v = i[np.concatenate(picked)], j[np.concatenate(picked)] + shift
        while True:
            low = np.minimum(label[u], label[v])
            before = label.copy()
            np.minimum.at(label, u, low)
            np.minimum.at(label, v, low)
            label = label[label]
            if (label == before).all():
                break
        apart = np.flatnonzero(label[i] != label[j + shift])
        fresh = apart[np.unique(label[i[apart]], return_index=True)[1]]
        picked.append(fresh)
    return np.concatenate(picked)


def near_vectors(spark: SparkSession, vectors: DataFrame, threshold: float = 0.95) -> DataFrame:
    """Links between all vectors whose cosine is ``threshold`` or more, counted and joined into components.

    ``vectors`` has ``vec_id`` and ``embedding``. Returns one row per input row: ``vec_id``, ``n_links`` (other rows linked
    directly), ``component_id`` (smallest ``vec_id`` reachable) and ``kept`` (whether that is its own). NULL or zero vectors
    and those with NULL or non-finite components are linked with nothing; vectors are compared with others of
    their own dimension only. Equal vectors are compared once and counted as often as they occur. Other columns are ignored.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    usable = (F.size("embedding") > 0) & F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x)) \
        & F.exists("embedding", lambda x: x != 0)
    rows = materialize(spark, rows.withColumn("usable", F.coalesce(usable, F.lit(False))), "vectors")
    distinct = materialize(spark, rows.filter("usable").groupBy("embedding").agg(
        F.min("vec_id").alias("smallest"), F.count("*").alias("copies")).withColumn("node", F.monotonically_increasing_id()),
        "distinct-vectors")
    links, edges = [], []
    for size, n in sorted((r["d"], r["n"]) for r in distinct.groupBy(F.size("embedding").alias("d")).agg(F.count("*").alias("n")).collect()):
        found = _links(spark, distinct.filter(F.size("embedding") == size), size, n, threshold)
        links.append(found.filter("links > 0").select(F.col("x").alias("node"), "links"))
        edges.append(found.filter("links = 0").select("x", "y"))
    named = distinct.select("node", "embedding", "smallest", (F.col("copies") - 1).alias("own"))
    if links:
        for more_links, more_edges in zip(links[1:], edges[1:]):
            links[0], edges[0] = links[0].union(more_links), edges[0].union(more_edges)
        groups = connected_components(spark, edges[0], "x", "y")
        named = (named.join(links[0].groupBy("node").agg(F.sum("links").alias("links")), "node", "left").join(groups, "node", "left")
                 .withColumn("component", F.coalesce("component", "node")))
        smallest = named.groupBy("component").agg(F.min("smallest").alias("component_id"))
        named = named.join(smallest, "component").select(
            "embedding", (F.col("own") + F.coalesce("links", F.lit(0))).alias("n_links"), "component_id")
    else:
        named = named.select("embedding", F.col("own").alias("n_links"), F.col("smallest").alias("component_id"))
    linked_rows = rows.filter("usable").join(named, "embedding").select("vec_id", "n_links", "component_id")
    alone = rows.filter("NOT usable").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked_rows.union(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def _links(spark: SparkSession, distinct: DataFrame, size: int, n: int, threshold: float) -> DataFrame:
    """Per tile pair: number of links of each node (x = y) and, with ``links`` 0, edges that connect the same nodes."""
    basis = principal_basis(distinct, size)
    length = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x * x))
    first = F.array(*map(F.lit, basis[:, 0].tolist()))
    along = F.aggregate(F.zip_with("embedding", first, lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x) / length
    tiles = materialize(spark, distinct.select("node", "copies", "embedding", F.coalesce(along, F.lit(0.0)).alias("along"))
                        .repartitionByRange(n // TILE + 1, "along").mapInArrow(
        _tiles, "low double, high double, nodes binary, copies binary, vectors binary")
        .withColumn("tile", F.monotonically_increasing_id()), "vector-tiles")
    # Unit vectors whose cosine reaches the threshold differ by at most this in any direction.
    reach = float(np.sqrt(2 - 2 * threshold)) + 1e-6
    side = lambda name: tiles.select(*(F.col(c).alias(f"{c}_{name}") for c in tiles.columns))
    first = F.struct("low_a", "tile_a") <= F.struct("low_b", "tile_b")
    # Every task reads its share of the tiles from the stored table; shuffling them would write each tile once for each partner.
    work = (side("a").join(side("b").hint("shuffle_replicate_nl"), first & (F.col("low_b") <= F.col("high_a") + reach))
            .select(F.col("tile_a") == F.col("tile_b"), "nodes_a", "nodes_b", "copies_a", "copies_b", "vectors_a", "vectors_b"))
    shared = spark.sparkContext.broadcast(basis)
    return materialize(spark, work.mapInArrow(_compare(shared, threshold), "x long, y long, links long"), "vector-links")
