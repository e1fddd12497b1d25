"""Link embeddings by cosine with an exact metric range join.

On the unit sphere a cosine of at least c means a Euclidean distance of at most
sqrt(2 - 2c), so links are a range join in a metric space. Pivots partition the
vectors: each belongs to the cell of its nearest pivot. By the triangle
inequality two linked vectors' distances to any pivot differ by at most the
range, so a vector is also copied to the cells whose border is within reach,
and only there. Then every vector finds all its partners inside its own cell,
cells are joined independently of each other, and no link is missed or counted
twice.

Equal vectors become one class first, so a vector that a third of all rows
repeat costs one comparison. Large cells are compared in blocks of bounded
size by matrix products in double precision; tasks return counts and a
spanning forest of their links, never the pairs. Vectors that spread evenly in
many dimensions have all borders within reach: they are compared block by block
with all others, which is the price of an exact answer there.

Pivots are picked from at most ``sample`` vectors with the smallest digests.
Vectors that are null, zero or hold null or non-finite components link with
nothing, nor do vectors of different lengths. A component is labelled by its
smallest id; null ids are ignored there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.components import connected_components
from .common import staged

#: Vectors that a cell should own, and the most that one task compares with the most others.
CELL, QUERIES, MEMBERS = 8192, 8192, 32768
#: Queries multiplied with a block at once.
ROWS = 256


def usable(vector) -> np.ndarray | None:
    """The vector in double precision, or None if it can link with nothing."""
    if not vector or any(x is None for x in vector):
        return None
    values = np.array(vector, float)
    return values if np.isfinite(values).all() and values.any() else None


def unit(values: np.ndarray) -> np.ndarray:
    """Rows scaled to length one; scaling by the largest component first avoids overflow."""
    values = values / np.abs(values).max(1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def vector_classes(vectors: DataFrame, column: str) -> DataFrame:
    """(vec_id, digest, length, vector): usable vectors as bytes, null for others."""
    names = ["vec_id", "digest", "length", "vector"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [usable(v) for v in batch.column(column).to_pylist()]
            data = [None if v is None else v.tobytes() for v in found]
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array([d and xxhash.xxh3_128_digest(d) for d in data], pa.binary()),
                                              pa.array([None if v is None else len(v) for v in found], pa.int32()), pa.array(data, pa.binary())], names)

    return vectors.select(F.col("vec_id").cast("long"), column).mapInArrow(run, "vec_id long, digest binary, length int, vector binary")


def choose_pivots(vectors: np.ndarray, count: int) -> np.ndarray:
    """Farthest-first: each pivot is the vector farthest from those before."""
    chosen = [0]
    nearest = vectors @ vectors[0]
    while len(chosen) < min(count, len(vectors)):
        chosen.append(int(nearest.argmin()))
        nearest = np.maximum(nearest, vectors @ vectors[chosen[-1]])
    return vectors[chosen]


def cells_of(vectors: np.ndarray, pivots: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's own cell, and a table that tells which cells' borders it can reach."""
    squares = np.maximum(2 - 2 * vectors @ pivots.T, 0)
    own = squares.argmin(1)
    nearest = squares[np.arange(len(own)), own][:, None]
    within = np.sqrt(squares) - np.sqrt(nearest) <= 2 * reach  # the triangle inequality
    between = np.sqrt(np.maximum(2 - 2 * pivots @ pivots.T, 0))[own]
    within &= squares - nearest <= 2 * reach * between + 1e-9  # the plane between two pivots
    within[np.arange(len(own)), own] = True
    return own, within


def deal_to_cells(classes: DataFrame, pivots: dict[int, np.ndarray], reach: float) -> DataFrame:
    """A row for each class and cell that needs it; ``own`` marks the cell it belongs to."""
    shared = classes.sparkSession.sparkContext.broadcast(pivots)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column("length").to_numpy()
            for length in np.unique(lengths):
                part = batch.filter(pa.array(lengths == length))
                vectors = unit(np.frombuffer(b"".join(part.column("vector").to_pylist())).reshape(-1, length))
                own, within = cells_of(vectors, shared.value[int(length)], reach)
                row, cell = np.nonzero(within)
                for start in range(0, len(row), 8192):
                    r, c = row[start:start + 8192], cell[start:start + 8192]
                    yield pa.RecordBatch.from_arrays([*(part.column(x).take(pa.array(r)) for x in ("digest", "copies", "length", "vector")),
                                                      pa.array(c, pa.int32()), pa.array(own[r] == c)], ["digest", "copies", "length", "vector", "cell", "own"])

    return classes.select("digest", "copies", "length", "vector").mapInArrow(
        run, "digest binary, copies long, length int, vector binary, cell int, own boolean")


def compare_block(queries: np.ndarray, members: np.ndarray, same: np.ndarray, copies: np.ndarray, cosine: float) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Each query's number of linked vectors, and links that connect them.

    ``same`` is the query's own place among the members, or -1."""
    counts, links, root = np.zeros(len(queries), np.int64), [], np.arange(len(queries) + len(members))
    for start in range(0, len(queries), ROWS):
        near = queries[start:start + ROWS] @ members.T >= cosine
        own = same[start:start + ROWS]
        near[np.flatnonzero(own >= 0), own[own >= 0]] = False
        counts[start:start + ROWS] = near @ copies
        for i in np.flatnonzero(near.any(1)):
            partners = np.flatnonzero(near[i])
            roots, first = np.unique(root[len(queries) + partners], return_index=True)
            new = roots != root[start + i]
            if new.any():
                links += [(start + int(i), int(j)) for j in partners[first[new]]]
                root[np.isin(root, roots)] = root[start + i]
    return counts, links


def linked_vectors(vectors: DataFrame, column: str = "embedding", cosine: float = 0.9, sample: int = 4096) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row."""
    rows = staged(vector_classes(vectors, column), "vectors")
    filled = rows.where("digest IS NOT NULL")
    classes = staged(filled.groupBy("digest").agg(
        F.count("*").alias("copies"), F.min("vec_id").alias("vec_id"), F.first("length").alias("length"), F.first("vector").alias("vector")), "vector-classes")
    pivots = {}
    for r in classes.groupBy("length").agg(F.count("*").alias("n")).collect():
        few = classes.where(F.col("length") == r["length"]).orderBy("digest").limit(sample).select("vector").collect()
        pivots[r["length"]] = choose_pivots(unit(np.stack([np.frombuffer(x["vector"]) for x in few])), -(-r["n"] // CELL))
    dealt = staged(deal_to_cells(classes, pivots, float(np.sqrt(2 - 2 * cosine)) + 1e-9), "vector-cells")

    sizes = dealt.groupBy("length", "cell").agg(
        F.ceil(F.sum(F.col("own").cast("int")) / QUERIES).cast("int").alias("a"), F.ceil(F.count("*") / MEMBERS).cast("int").alias("b"))
    place = lambda n: F.pmod(F.xxhash64("digest"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    blocks = dealt.join(sizes.where("a > 0"), ["length", "cell"])
    kept = ["length", "cell", "digest", "copies", "vector"]
    asked = blocks.where("own").select(*kept, place("a").alias("q"), every("b").alias("m"), F.lit(True).alias("query"))
    given = blocks.select(*kept, place("b").alias("m"), every("a").alias("q"), F.lit(False).alias("query"))

    def compare(table: pa.Table) -> pa.Table:
        query = table.column("query").to_numpy()
        values = unit(np.frombuffer(b"".join(table.column("vector").to_pylist())).reshape(len(query), -1))
        digests = np.array(table.column("digest").to_pylist(), object)
        at = {d: i for i, d in enumerate(digests[~query])}
        asked, given = digests[query], digests[~query]
        counts, links = compare_block(values[query], values[~query], np.array([at.get(d, -1) for d in asked], int), table.column("copies").to_numpy()[~query], cosine)
        some = np.flatnonzero(counts)
        return pa.table({"u": pa.array([*asked[some], *(asked[i] for i, _ in links)], pa.binary()),
                         "v": pa.array([*[None] * len(some), *(given[j] for _, j in links)], pa.binary()),
                         "n": pa.array([*counts[some].tolist(), *[0] * len(links)], pa.int64())})

    found = staged(asked.unionByName(given).groupBy("length", "cell", "q", "m").applyInArrow(compare, "u binary, v binary, n long"), "vector-links")
    links = found.where("v IS NOT NULL").select("u", "v")
    nodes = links.select(F.col("u").alias("id")).unionByName(links.select(F.col("v").alias("id"))).distinct()
    linked = connected_components(nodes, links).join(classes.select(F.col("digest").alias("id"), "vec_id"), "id")
    least = linked.groupBy("component").agg(F.min("vec_id").alias("least"))
    labels = (classes.select("digest", "copies", "vec_id")
              .join(linked.join(least, "component").select(F.col("id").alias("digest"), "least"), "digest", "left")
              .join(found.groupBy(F.col("u").alias("digest")).agg(F.sum("n").alias("n")), "digest", "left")
              .select("digest", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("least", "vec_id").alias("component_id"))
              .where("n_links > 0"))
    return (rows.select("vec_id", "digest").join(staged(labels, "vector-labels"), "digest", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))
