"""Merkle manifest of a dataset: one root digest, and a proof for every row.

Each row is a leaf. Per language, runs of eight consecutive nodes become the digest of
their joined digests until one node remains, the subroot; the subroots form the top tree
in the same way. With the root and the siblings along its way up, a single row can be
checked without the rest of the dataset.

The digests are computed by time-forward processing. Nodes are labelled by level and
position, and every digest is a message to its parent, held in a priority queue ordered by
the label of the receiver; when a label comes up, all its children have reported. A second
sweep in reversed order hands each node the siblings above it, down to the leaves. The
queue is external: blocks of a few thousand nodes each have their part of it in memory, and
Spark's shuffle delivers the messages between blocks. The number of sweeps grows with the
logarithm of the table's size.

Edge cases: a null value counts as ``-``, and rows without a language form the first tree;
rows that repeat, or share a doc_id, are leaves of their own, ordered by their digests; an
empty table has no rows to prove; a text is hashed as a whole, whatever its length; columns
outside the manifest are ignored, whatever their names.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import materialize

FAN_OUT = 8
# Levels that one block covers: 8**4 nodes at its bottom.
BLOCK_LEVELS = 4
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")

# The siblings before and after a node, from its own level up to the root.
_WAY_UP = "before array<string>, after array<string>"


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_digest(values: list[Column]) -> Column:
    """The digest of a row; each value is preceded by its length in bytes."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _height(size: int) -> int:
    """The levels above ``size`` nodes."""
    levels = 0
    while size > 1:
        size, levels = -(-size // FAN_OUT), levels + 1
    return levels


def _forward(digests: list[str], levels: int) -> tuple[str, dict[tuple[int, int], list[str]]]:
    """The digest on top of a block, and what each node received from its children.

    Nodes are labelled (level, position) and appear in that order.
    """
    queue = [((1, i // FAN_OUT), i, d) for i, d in enumerate(digests)]
    received, top = {}, digests[0]
    while levels and queue:
        label, children = queue[0][0], []
        while queue and queue[0][0] == label:
            children.append(heappop(queue)[2])
        received[label], top = children, _digest("".join(children))
        level, position = label
        if level < levels:
            heappush(queue, ((level + 1, position // FAN_OUT), position, top))
    return top, received


def _backward(received: dict[tuple[int, int], list[str]], levels: int, above: tuple | None) -> dict[tuple[int, int], tuple | None]:
    """For each node at the bottom of a block, its way up as a chain ((before, after), rest).

    ``above`` is the way up from the top of the block. Nodes share the parts that their
    ways have in common.
    """
    ways = {(levels, 0): above}
    for (level, position), children in reversed(received.items()):
        way = ways.pop((level, position))
        for i in range(len(children)):
            siblings = ("".join(children[:i]), "".join(children[i + 1 :]))
            ways[level - 1, position * FAN_OUT + i] = (siblings, way)
    return ways


def _steps(way: tuple | None) -> list[tuple[str, str]]:
    steps = []
    while way:
        step, way = way
        steps.append(step)
    return steps


def numbered(leaves: DataFrame, order: list[str]) -> DataFrame:
    """``leaves`` (tree, ...) with each row's ``position`` in its tree and the tree's ``size``.

    A distributed sort places the rows, and only the row counts of its parts are summed,
    so a tree that holds most of the rows still spreads over all tasks.
    """
    placed = leaves.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    placed = materialize(placed.withColumn("place", F.monotonically_increasing_id()), "merkle_leaves")
    # The upper bits of a place are the part of the sort.
    placed = placed.withColumn("part", F.shiftright("place", 33))
    parts = placed.groupBy("tree", "part").agg(F.count(F.lit(1)).alias("rows"), F.min("place").alias("first"))
    tree = Window.partitionBy("tree")
    earlier = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(
        "tree", "part", (F.coalesce(F.sum("rows").over(earlier), F.lit(0)) - F.col("first")).alias("shift"), F.sum("rows").over(tree).alias("size")
    )
    return placed.join(parts, ["tree", "part"]).withColumn("position", F.col("place") + F.col("shift")).drop("place", "part", "shift")


def _blocks(nodes: DataFrame, block_levels: int) -> DataFrame:
    return nodes.withColumn("block", F.expr(f"position div {FAN_OUT**block_levels}"))


def _block_nodes(block: pa.Table, block_levels: int) -> tuple[pa.Table, int]:
    """The nodes of a block in order, and the levels it has."""
    nodes = block.sort_by("position")
    return nodes, min(block_levels, _height(nodes["size"][0].as_py()))


def climb(leaves: DataFrame, block_levels: int) -> list[DataFrame]:
    """``leaves`` (tree, size, position, digest) and the layers above them, up to the roots."""

    def rise(block: pa.Table) -> pa.Table:
        nodes, levels = _block_nodes(block, block_levels)
        first = nodes.slice(0, 1).to_pylist()[0]
        top, _ = _forward(nodes["digest"].to_pylist(), levels)
        above = {"tree": first["tree"], "size": -(-first["size"] // FAN_OUT**block_levels), "position": first["block"], "digest": top}
        return pa.Table.from_pylist([above])

    layers, open_trees = [leaves], True
    while open_trees:
        nodes = _blocks(layers[-1].select("tree", "size", "position", "digest"), block_levels)
        above = nodes.groupBy("tree", "block").applyInArrow(rise, "tree string, size bigint, position bigint, digest string")
        layers.append(materialize(above, "merkle_nodes"))
        open_trees = not layers[-1].where("size > 1").isEmpty()
    return layers


def descend(
    layers: list[DataFrame], roots: DataFrame, kept: list[str], finish: Callable[[dict, list], dict], schema: str, block_levels: int
) -> DataFrame:
    """Hands every leaf its way up and returns ``finish(leaf, steps)`` as rows of ``schema``.

    ``roots`` (tree, before, after, and the ``kept`` columns) holds the way up from each
    tree's root; leaves get the ``kept`` values of their tree as well.
    """

    def spread(leaf_layer: bool, names: list[str]):
        def fall(block: pa.Table, messages: pa.Table) -> pa.Table:
            nodes, levels = _block_nodes(block, block_levels)
            _, received = _forward(nodes["digest"].to_pylist(), levels)
            message = messages.to_pylist()[0]
            way = None
            for step in reversed(list(zip(message["before"], message["after"], strict=True))):
                way = (step, way)
            ways, rows = _backward(received, levels, way), []
            shared = {name: message[name] for name in kept}
            for i, node in enumerate(nodes.to_pylist()):
                steps = _steps(ways[0, i])
                if leaf_layer:
                    rows.append(finish(node | shared, steps))
                else:
                    before, after = [b for b, _ in steps], [a for _, a in steps]
                    rows.append({"tree": node["tree"], "position": node["position"], "before": before, "after": after, **shared})
            return pa.table({name: pa.array([r[name] for r in rows], types[name]) for name in names})

        types = {"doc_id": pa.int64(), "position": pa.int64(), "verified": pa.bool_()}
        types = {name: types.get(name, pa.string()) for name in names} | {n: pa.list_(pa.string()) for n in names if n in ("before", "after")}
        return fall

    inner = f"tree string, position bigint, {_WAY_UP}" + "".join(f", {name} string" for name in kept)
    messages = roots.withColumn("position", F.lit(0).cast("bigint"))
    for depth in range(len(layers) - 2, -1, -1):
        below = schema if depth == 0 else inner
        names = [field.split()[0] for field in below.split(", ")]
        nodes = _blocks(layers[depth], block_levels).groupBy("tree", "block")
        sent = messages.withColumnRenamed("position", "block").groupBy("tree", "block")
        messages = nodes.cogroup(sent).applyInArrow(spread(depth == 0, names), below)
        if depth:
            messages = materialize(messages, "merkle_ways")
    return messages


def _entry(node: dict, steps: list[tuple[str, str]]) -> dict:
    """The way up from a subroot, addressed to its tree."""
    return {"tree": node["name"], "before": [b for b, _ in steps], "after": [a for _, a in steps], "subroot": node["digest"], "root": node["root"]}


def _proof(leaf: dict, steps: list[tuple[str, str]]) -> dict:
    """A row's proof, and the root that follows from the row as received."""
    folded = leaf["received"]
    for before, after in steps:
        folded = _digest(before + folded + after)
    return {
        "doc_id": leaf["doc_id"],
        "leaf": leaf["digest"],
        "subroot": leaf["subroot"],
        "root": leaf["root"],
        "proof_sha256": _digest("".join(before + after for before, after in steps)),
        "folded_root": folded,
        "verified": folded == leaf["root"],
    }


def manifest(documents: DataFrame, received: dict[str, Column] | None = None, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """The manifest of ``documents``, and whether each row as received still fits it.

    ``received`` gives the values of a copy to verify, as expressions over ``documents``;
    other columns are taken as they are. Returns doc_id, leaf, subroot, root, proof_sha256
    (the digest of all siblings on the way up), folded_root and verified.
    """
    own = [F.col(c) for c in COLUMNS]
    copy = [(received or {}).get(c, F.col(c)) for c in COLUMNS]
    # Sorts rows without a language first.
    tree = F.coalesce(F.concat(F.lit("="), "lang"), F.lit(""))
    leaves = documents.select(tree.alias("tree"), "doc_id", leaf_digest(own).alias("digest"), leaf_digest(copy).alias("received"))
    layers = climb(materialize(numbered(leaves, ["doc_id", "digest"]), "merkle_numbered"), block_levels)

    subroots = layers[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    top = climb(materialize(numbered(subroots, ["name"]), "merkle_subroots"), block_levels)
    nothing = F.array().cast("array<string>")
    root = top[-1].select("tree", nothing.alias("before"), nothing.alias("after"), F.col("digest").alias("root"))
    ways = descend(top, root, ["root"], _entry, f"tree string, {_WAY_UP}, subroot string, root string", block_levels)
    columns = "doc_id bigint, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
    return descend(layers, materialize(ways, "merkle_roots"), ["subroot", "root"], _proof, columns, block_levels)
