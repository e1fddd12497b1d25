"""Merkle manifest: one root digest for a dataset, and a proof for every row.

Each row becomes a leaf, the digest of its fields. The leaves of a group, in
key order, are the lowest nodes of its tree; two neighbours at a time become
the digest of both (a last one without neighbour, of itself alone) until one
node is left, the group's subroot. The subroots, in group order, form the last
tree in the same way, whose only node is the root. With the siblings on its
way up, anyone can show that a row belongs to the root without the other rows.

Trees are cut into superblocks of neighbouring nodes, 1,024 if not told otherwise. A first pass turns
every superblock into its top node, so that few nodes are left to pair; this
repeats until each tree is one node. The way back cogroups each superblock with
the siblings above it, one short row, and there builds its nodes again, joins
the proofs and folds them. So a tree of any size is spread over tasks of bounded
size, and the digests of rows are the most that is ever shuffled.

Null values, null keys and null groups count as values of their own and come
first. Rows with equal keys stand in the order of their digests; equal rows
get a leaf each. Other columns are ignored. An empty table has no root.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Mapping, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import staged

NODE = "tree string, pos long, node string, size long"
ABOVE = "tree string, pos long, path string, subroot string, root string"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def row_digest(values: Iterable[Column]) -> Column:
    """sha256 of the values as text, each after its length in bytes and a colon; ``-`` for null."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def pair_up(nodes: list[str], levels: int) -> list[list[str]]:
    """The nodes, and the nodes of each of the ``levels`` above them."""
    layers = [nodes]
    for _ in range(levels):
        below = layers[-1]
        layers.append([digest("".join(below[i:i + 2])) for i in range(0, len(below), 2)])
    return layers


def way_up(layers: list[list[str]], i: int) -> list[str]:
    """The siblings of node ``i`` up to the last layer, each after ``L`` or ``R``
    for its side; ``.`` where there is none."""
    steps = []
    for layer in layers[:-1]:
        other = i ^ 1
        steps.append("." if other >= len(layer) else ("L" if other < i else "R") + layer[other])
        i //= 2
    return steps


def fold(node: str, path: Iterable[str]) -> str:
    """The root that follows from a node and the siblings on its way up."""
    for step in path:
        node = digest(step[1:] + node if step[0] == "L" else node if step == "." else node + step[1:])
    return node


def _pair_block(block: pd.DataFrame, levels: int) -> list[list[str]]:
    """The layers of a superblock. In a tree that is one superblock they end with its root."""
    return pair_up(block["node"].tolist(), min(levels, (int(block["size"].iat[0]) - 1).bit_length()))


def _numbered(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """``rows`` with ``pos``, their place in their ``tree`` by ``order``, and ``size``, the tree's rows.

    Rows are dealt by ranges and sorted within each. What the ranges before it
    hold of a tree, plus its place in the range, is a row's place: no tree is
    ever sorted by one task."""
    in_range = F.shiftright("_row", 33)
    dealt = staged(rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                   .withColumn("_row", F.monotonically_increasing_id()), "ranges")
    tree = Window.partitionBy("tree")
    ranges = (dealt.groupBy("tree", in_range.alias("_range")).agg(F.min("_row").alias("_first"), F.count("*").alias("_n"))
              .select("tree", "_range", (F.sum("_n").over(tree.orderBy("_range")) - F.col("_n") - F.col("_first")).alias("_shift"),
                      F.sum("_n").over(tree).alias("size")))
    return (dealt.withColumn("_range", in_range).join(ranges, ["tree", "_range"])
            .withColumn("pos", F.col("_row") + F.col("_shift")).drop("_row", "_range", "_shift"))


def _superblock(levels: int) -> Column:
    return F.shiftright("pos", levels).alias("block")


def _layers(nodes: DataFrame, levels: int) -> list[DataFrame]:
    """``nodes`` and the top nodes of superblocks, again and again until each tree is one node."""
    def top(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        node = _pair_block(block.sort_values("pos"), levels)[-1]
        return pd.DataFrame({"tree": [key[0]], "pos": [key[1]], "node": node, "size": [-(-int(block["size"].iat[0]) >> levels)]})

    layers, left = [nodes], nodes.agg(F.max("size")).first()[0] or 0
    while len(layers) == 1 or left > 1:
        below = layers[-1].select("tree", "pos", "node", "size")
        layers.append(staged(below.groupBy("tree", _superblock(levels)).applyInPandas(top, NODE), "nodes"))
        left = -(-left >> levels)
    return layers


def _exchange(nodes: DataFrame, above: DataFrame, levels: int, finish, schema: str) -> DataFrame:
    """Bring each superblock together with the way from its top node to the root.

    ``finish`` gets the superblock's rows in order, the steps from each of them
    to the root, and the row from above."""
    def join(block: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        block, outer = block.sort_values("pos", ignore_index=True), outer.iloc[0]
        layers, rest = _pair_block(block, levels), [step for step in outer["path"].split(",") if step]
        return finish(block, [way_up(layers, i) + rest for i in range(len(block))], outer)

    return nodes.groupBy("tree", _superblock(levels)).cogroup(above.groupBy("tree", F.col("pos").alias("block"))).applyInPandas(join, schema)


def _paths(block: pd.DataFrame, paths: list[list[str]], outer: pd.Series) -> pd.DataFrame:
    return block[["tree", "pos"]].assign(path=[",".join(path) for path in paths], subroot=outer["subroot"], root=outer["root"])


def _ways_down(layers: list[DataFrame], above: DataFrame, levels: int) -> DataFrame:
    """From the ways above the last layer to those above the superblocks of the first."""
    for nodes in reversed(layers[1:-1]):
        above = _exchange(nodes, above, levels, _paths, ABOVE)
    return above


def merkle_manifest(
    rows: DataFrame, fields: Sequence[str], key: str, group: str, found: Mapping[str, Column] | None = None, siblings: bool = False,
    levels: int = 10,
) -> DataFrame:
    """Per row of ``rows``: ``key``, ``leaf``, ``subroot``, ``root``, ``proof_sha256`` (digest of the siblings on
    its way up), ``folded_root`` and ``verified``.

    The leaf is the digest of ``fields``. ``found`` gives fields the values that a
    copy of the row holds now: ``folded_root`` is what they lead to with the
    manifest's siblings, and ``verified`` tells whether that is the root. With
    ``siblings`` the steps of the way up come along as an array, as ``fold``
    takes them. A superblock holds 2 ** ``levels`` nodes."""
    now = {name: (found or {}).get(name, F.col(name)) for name in fields}
    changed = F.lit(False)
    for name in found or {}:
        changed = changed | ~F.col(name).eqNullSafe(now[name])
    leaves = rows.select(
        F.col(key).alias("key"), F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree"),
        row_digest(map(F.col, fields)).alias("node"), F.when(changed, row_digest(now.values())).alias("now"),
        F.monotonically_increasing_id().alias("copy"))
    leaves = staged(_numbered(staged(leaves, "leaves"), ["key", "node", "copy"]).drop("copy")
                    .withColumn("key", F.col("key").cast("string")), "leaves")  # pandas would round long keys beside nulls
    layers = _layers(leaves, levels)

    subroots = _numbered(layers[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "node"), ["name"])
    tops = _layers(staged(subroots, "subroots"), levels)
    root = tops[-1].select("tree", "pos", F.lit("").alias("path"), F.lit("").alias("subroot"), F.col("node").alias("root"))
    above = _exchange(tops[0].drop("name"), _ways_down(tops, root, levels), levels, _paths, ABOVE)
    above = above.select("pos", "path", "root").join(tops[0].select("pos", "name", "node"), "pos")
    above = above.select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("pos"), "path", F.col("node").alias("subroot"), "root")

    def finish(block: pd.DataFrame, paths: list[list[str]], outer: pd.Series) -> pd.DataFrame:
        nodes = block["node"]
        out = pd.DataFrame({
            "key": block["key"], "leaf": nodes, "subroot": outer["subroot"], "root": outer["root"],
            "proof_sha256": [digest("".join(step[1:] for step in path)) for path in paths],
            "folded_root": [fold(now or node, path) for now, node, path in zip(block["now"], nodes, paths)]})
        out["verified"] = out["folded_root"] == out["root"]
        return out.assign(siblings=paths) if siblings else out

    schema = "key string, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
    proofs = _exchange(leaves, _ways_down(layers, above, levels), levels, finish, schema + ", siblings array<string>" * siblings)
    return proofs.select(F.col("key").cast(rows.schema[key].dataType).alias(key), *proofs.columns[1:])
