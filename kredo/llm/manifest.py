"""A Merkle manifest of a dataset: one digest for all rows, and for each row the proof that it belongs to them.

Rows are the leaves of one tree for each group, and the groups' roots the leaves of a last tree. A tree is cut into
superblocks of 4096 nodes. Reducing each superblock to its top gives the next, far smaller layer of nodes, up to the root.
On the way back each superblock meets the one path that leads on from its top, so that a task reduces its leaves once more,
joins their proofs and folds them without seeing the rest of the tree.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kredo.llm.places import numbered
from kredo.session import cut_lineage

#: Levels of a tree in a superblock.
LEVELS = 12

NODES = "tree string, place long, size long, node string, name string, claimed string"
PATHS = "tree string, place long, name string, node string, subroot string, root string, path string, folded string"


def record_digest(*columns: str | Column) -> Column:
    """SHA-256 of a row's values, each written as its length in bytes, a colon and itself; null is a dash."""

    def entry(value: str | Column) -> Column:
        text = (F.col(value) if isinstance(value, str) else value).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(entry, columns)), 256)


def digest(nodes: str) -> str:
    return hashlib.sha256(nodes.encode()).hexdigest()


def reduced(nodes: list[str], height: int) -> list[list[str]]:
    """The levels of a superblock, from its nodes up to its top. The last superblock of a tree is as high as all others: a
    node without a neighbour is hashed alone."""
    levels = [nodes]
    for _ in range(height):
        nodes = [digest("".join(nodes[i : i + 2])) for i in range(0, len(nodes), 2)]
        levels.append(nodes)
    return levels


def paths(levels: list[list[str]], above: str) -> list[str]:
    """From each lowest node to the root: a sibling to the left (<) or to the right (>) with its digest, or none (.)."""
    found = [above]
    for nodes in reversed(levels[:-1]):
        last = len(nodes) - 1
        steps = ("<" + nodes[i - 1] if i & 1 else ">" + nodes[i + 1] if i < last else "." for i in range(last + 1))
        found = [step + found[i >> 1] for i, step in enumerate(steps)]
    return found


def folded(node: str, path: str) -> str:
    """The root that a node and its path lead to."""
    at = 0
    while at < len(path):
        side, sibling = path[at], path[at + 1 : at + 65]
        node = digest(node if side == "." else sibling + node if side == "<" else node + sibling)
        at += 1 if side == "." else 65
    return node


def _tops(nodes: DataFrame) -> DataFrame:
    """The top of each superblock, as the nodes of the next layer."""

    most = LEVELS

    def top(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("place")
        last = int(rows["size"].iloc[0]) - 1
        node = reduced(rows["node"].tolist(), min(most, last.bit_length()))[-1][0]
        return pd.DataFrame([(*key, (last >> most) + 1, node, None, None)], columns=["tree", "place", "size", "node", "name", "claimed"])

    return nodes.groupBy("tree", F.shiftright("place", LEVELS).alias("block")).applyInPandas(top, NODES)


def _finished(nodes: DataFrame, tops: DataFrame) -> DataFrame:
    """Every node with its path to the root, from the path of its superblock's top."""

    most = LEVELS

    def finish(rows: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        rows, outer = rows.sort_values("place"), outer.iloc[0]
        own, last = rows["node"].tolist(), int(rows["size"].iloc[0]) - 1
        ways = paths(reduced(own, min(most, last.bit_length())), outer["path"])
        start = [claim or node for claim, node in zip(rows["claimed"], own, strict=True)]
        ends = [folded(node, way) for node, way in zip(start, ways, strict=True)]
        rows = rows.assign(subroot=outer["subroot"], root=outer["root"], path=ways, folded=ends)
        return rows[["tree", "place", "name", "node", "subroot", "root", "path", "folded"]]

    blocks = nodes.groupBy("tree", F.shiftright("place", LEVELS).alias("block"))
    return blocks.cogroup(tops.groupBy("tree", "place")).applyInPandas(finish, PATHS)


def _climbed(nodes: DataFrame, largest: int) -> DataFrame:
    """Every node with its path to the root of its tree; no tree has more than ``largest`` nodes."""
    if largest > 1:
        return _finished(nodes, _climbed(cut_lineage(_tops(nodes)), (largest - 1 >> LEVELS) + 1))
    node = F.col("node")
    return nodes.select("tree", "place", "name", "node", node.alias("subroot"), node.alias("root"), F.lit("").alias("path"), node.alias("folded"))


def _largest(nodes: DataFrame) -> int:
    return nodes.agg(F.max("size")).first()[0] or 0


def manifest(docs: DataFrame, columns: list[str], group: str, order: str, claimed: Column | None = None) -> DataFrame:
    """``order``, leaf, subroot, root, path and folded_root of every row.

    The leaf is the digest of ``columns``. Within a group, leaves stand by ``order``, then by digest, and every two in a row
    are hashed together, level by level, a last single one alone; a group of one row is its own subroot. The subroots, by
    the UTF-8 bytes of their group with null first, lead to the root in the same way. ``path`` lists a leaf's siblings up to the root with
    their side. ``claimed`` is a digest to check in place of the leaf (null: the leaf itself); folded_root is what it leads
    to, and equals root only for the true leaf.

    Null values have a digest of their own, also in ``group`` and ``order``. Repeated rows are leaves side by side. An empty
    table has no rows and no root. Other columns of the table are not looked at.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    claim = (F.lit(None) if claimed is None else claimed).cast("string")
    rows = docs.select(
        tree.alias("tree"), F.col(order).alias("key"), record_digest(*columns).alias("node"), claim.alias("claimed"), F.monotonically_increasing_id().alias("copy")
    )
    placed = numbered(cut_lineage(rows), "tree", ["key", "node", "copy"])
    # Pandas would turn whole numbers beside a null into floating ones, so keys travel as text.
    leaves = placed.select("tree", "place", "size", "node", F.col("key").cast("string").alias("name"), "claimed")
    inner = cut_lineage(_climbed(cut_lineage(_tops(leaves)), (_largest(leaves) - 1 >> LEVELS) + 1))
    groups = inner.where("place = 0").select(F.lit("").alias("all"), F.col("tree").alias("name"), F.col("subroot").alias("node"))
    groups = numbered(groups, "all", ["name"]).select(F.col("all").alias("tree"), "place", "size", "node", "name", F.lit(None).cast("string").alias("claimed"))
    above = _climbed(groups, _largest(groups)).select(F.col("name").alias("tree"), "root", F.col("path").alias("onward"))
    outer = inner.drop("root").join(above, "tree").withColumn("path", F.concat("path", "onward"))
    found = _finished(leaves, outer.select("tree", "place", "subroot", "root", "path"))
    key = F.col("name").cast(docs.schema[order].dataType).alias(order)
    return found.select(key, F.col("node").alias("leaf"), "subroot", "root", "path", F.col("folded").alias("folded_root"))
