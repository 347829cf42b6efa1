"""Near-duplicate embeddings by a pigeonhole join over subspaces.

Unit vectors with cosine c are sqrt(2 - 2c) apart.  Rotated and cut into
``SUBSPACES`` blocks, two vectors that close must be close in some block: their
squared distance there is within the block's share of the budget.  So every
block is range-joined on its own: vectors are filed in a grid over its first two
coordinates, whose cells are as wide as the radius, and compared with their own
and the neighbouring cells.  Whoever meets the block's budget is verified with
the whole vectors in double precision.

A pair is counted in the first block that finds it.  Pairs themselves are never
returned: a task adds up the links of each vector and reduces its links to stars
with the same components.  Crowded cells are compared part by part.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchrules.llm.common import read_table, stored
from batchrules.operators.graph import connected_components

MIN_COSINE = 0.9
SUBSPACES = 4
# Vectors compared at once: two such parts fit in a task's memory many times.
PART = 8_192
SEED = 20


class Subspaces:
    """The rotation, its blocks and their grids, for vectors of one length."""

    def __init__(self, size: int, min_cosine: float, kind: str):
        self.kind = np.dtype(kind)
        rotation, _ = np.linalg.qr(np.random.default_rng(SEED).normal(size=(size, size)))
        self.rotation = rotation
        self.blocks = np.array_split(np.arange(size), min(SUBSPACES, size))
        # Proportional shares, with room for rounding.
        self.budgets = [(2 - 2 * min_cosine) * len(b) / size + 1e-6 for b in self.blocks]

    def units(self, column: pa.Array) -> np.ndarray:
        """Packed vectors at length one, in double precision."""
        vectors = np.frombuffer(b"".join(column.to_pylist()), self.kind).reshape(len(column), -1).astype(np.float64)
        vectors /= np.abs(vectors).max(axis=1, keepdims=True)
        return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)

    def cells(self, rotated: np.ndarray, block: int) -> np.ndarray:
        """Grid cell (two small numbers) of each vector in a block."""
        axes = self.blocks[block][:2]
        grid = np.floor(rotated[:, axes] / np.sqrt(self.budgets[block])).astype(np.int64)
        return grid if len(axes) == 2 else np.c_[grid, np.zeros(len(grid), np.int64)]


def _count_cells(spaces: Subspaces):
    def run(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            rotated = spaces.units(batch.column("vector")) @ spaces.rotation
            for block in range(len(spaces.blocks)):
                cells, n = np.unique(spaces.cells(rotated, block), axis=0, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(n), block)), pa.array(cells[:, 0]), pa.array(cells[:, 1]), pa.array(n)],
                    ["block", "x", "y", "n"])
    return run


def _deal(spaces: Subspaces, parts: dict[tuple[int, int, int], int]):
    """Copies of every vector for each pair of cell parts in which it is compared."""
    def run(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            rotated = spaces.units(batch.column("vector")) @ spaces.rotation
            share = batch.column("share").to_numpy()
            for block in range(len(spaces.blocks)):
                cells = spaces.cells(rotated, block)
                for x, y in np.unique(cells, axis=0).tolist():
                    rows = np.flatnonzero((cells[:, 0] == x) & (cells[:, 1] == y))
                    mine = share[rows] % parts[block, x, y]
                    for dx in (-1, 0, 1):
                        for dy in (-1, 0, 1):
                            for part in range(parts.get((block, x + dx, y + dy), 0)):
                                for own in range(parts[block, x, y]):
                                    some = rows[mine == own]
                                    a, b = (x, y, own), (x + dx, y + dy, part)
                                    if not len(some):
                                        continue
                                    group = f"{block} {min(a, b)} {max(a, b)}"
                                    taken = pa.array(some)
                                    yield pa.RecordBatch.from_arrays(
                                        [pa.array([group] * len(some)), pa.array(np.full(len(some), block, np.int32)),
                                         pa.array(np.full(len(some), int(a > b), np.int32)),
                                         *[batch.column(c).take(taken) for c in ("vec_id", "copies", "vector")]],
                                        ["group", "block", "side", "vec_id", "copies", "vector"])
    return run


def _unite(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after joining the ends of links: the smallest position of each component."""
    while True:
        low = np.minimum(label[a], label[b])
        if (label[a] == label[b]).all():
            return label
        np.minimum.at(label, label[a], low)
        np.minimum.at(label, label[b], low)
        while (label[label] != label).any():
            label = label[label]


def _compare(spaces: Subspaces, min_cosine: float):
    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        side = table.column("side").to_numpy()
        copies = table.column("copies").to_numpy()
        units = spaces.units(table.column("vector"))
        rotated = units @ spaces.rotation
        block = int(table.column("block")[0].as_py())
        axes, budget = spaces.blocks[block], spaces.budgets[block]
        near = rotated[:, axes].astype(np.float32)
        size = (near ** 2).sum(axis=1)
        # Parts of two cells meet each other; a part alone meets itself.
        left = np.flatnonzero(side == 0)
        right = np.flatnonzero(side == 1)
        alone = not len(right)
        right = left if alone else right
        links, label = np.zeros(len(side), np.int64), np.arange(len(side))
        for i in range(0, len(left), 256):
            rows = left[i:i + 256]
            distance = size[rows][:, None] + size[right] - 2 * near[rows] @ near[right].T
            a, b = np.nonzero(distance <= budget + 1e-5)
            a, b = rows[a], right[b]
            if alone:
                a, b = a[a < b], b[a < b]
            for j in range(0, len(a), 100_000):
                p, q = a[j:j + 100_000], b[j:j + 100_000]
                apart = (rotated[p] - rotated[q]) ** 2
                good = np.einsum("ij,ij->i", units[p], units[q]) >= min_cosine
                good &= apart[:, axes].sum(axis=1) <= budget
                for earlier in range(block):
                    good &= apart[:, spaces.blocks[earlier]].sum(axis=1) > spaces.budgets[earlier]
                p, q = p[good], q[good]
                links += np.bincount(p, copies[q], len(side)).astype(np.int64)
                links += np.bincount(q, copies[p], len(side)).astype(np.int64)
                label = _unite(label, p, q)
        linked = np.flatnonzero(links)
        ids = table.column("vec_id")
        return pa.table({"a": ids.take(pa.array(linked)), "b": ids.take(pa.array(label[linked])),
                         "links": pa.array(links[linked])})
    return run


def near_duplicate_vectors(embeddings: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of every row.

    ``embeddings`` has ``vec_id`` and ``embedding``, an array of numbers.
    Vectors link if their cosine is ``min_cosine`` or more; ``n_links`` counts
    the others linked directly and ``component_id`` is the smallest ``vec_id``
    reachable.  Vectors that are NULL, empty, zero or not finite link with
    nothing, nor do vectors of different lengths or without any ``vec_id``.
    Equal vectors are compared once, so repeated rows are each other's links;
    different vectors under one ``vec_id`` share their links.  An empty table
    gives an empty result.
    """
    spark = embeddings.sparkSession
    id_type = embeddings.schema["vec_id"].dataType.simpleString()
    single = embeddings.schema["embedding"].dataType.elementType.typeName() == "float"
    values = F.col("embedding") if single else F.col("embedding").cast("array<double>")
    usable = (F.size("embedding") > 0) & F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) \
        & F.exists(values, lambda x: x != 0)
    rows = stored(embeddings.select("vec_id", F.when(usable, values).alias("embedding")), "vectors")
    distinct = stored(
        rows.where("embedding is not null").groupBy("embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
        .where("vec_id is not null"), "distinct-vectors")

    found = None
    for (size,) in distinct.select(F.size("embedding")).distinct().collect():  # vector lengths, usually one
        spaces = Subspaces(size, min_cosine, "f4" if single else "f8")
        same = distinct.where(F.size("embedding") == size).select(
            "vec_id", "copies", F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)).alias("share"), "embedding") \
            .mapInArrow(_pack, f"vec_id {id_type}, copies long, share long, vector binary")
        # A grid has at most (2 / radius + 1)^2 cells a block, whatever the data.
        cells = same.mapInArrow(_count_cells(spaces), "block long, x long, y long, n long") \
            .groupBy("block", "x", "y").agg(F.sum("n").alias("n")).collect()
        parts = {(c["block"], c["x"], c["y"]): -(-c["n"] // PART) for c in cells}
        links = same.mapInArrow(_deal(spaces, parts), f"group string, block int, side int, vec_id {id_type}, "
                                                      "copies long, vector binary") \
            .groupBy("group").applyInArrow(_compare(spaces, min_cosine), f"a {id_type}, b {id_type}, links long")
        found = links if found is None else found.unionByName(links)
    if found is None:
        found = spark.createDataFrame([], f"a {id_type}, b {id_type}, links long")
    found = stored(found, "vector-links")

    components = connected_components(found.select("a", "b"))
    named = distinct.join(found.groupBy(F.col("a").alias("vec_id")).agg(F.sum("links").alias("links")), "vec_id", "left") \
        .join(components.withColumnRenamed("node", "vec_id"), "vec_id", "left") \
        .select("embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                F.coalesce("component", "vec_id").alias("component_id"))
    return rows.join(named, "embedding", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id")) \
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def _pack(batches):
    for batch in batches:
        lists = batch.column("embedding")
        vectors = lists.flatten().to_numpy().reshape(len(lists), -1) if len(lists) else np.zeros((0, 1))
        yield pa.RecordBatch.from_arrays(
            [batch.column("vec_id"), batch.column("copies"), batch.column("share"),
             pa.array([v.tobytes() for v in vectors], pa.binary())], ["vec_id", "copies", "share", "vector"])


def embedding_dedup_query(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate links and group of every vector of ``embeddings``."""
    return near_duplicate_vectors(read_table(spark, folder, "embeddings"))
