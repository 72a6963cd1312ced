"""A Merkle manifest of a dataset: one digest vouches for every row, and a short proof ties a row to it.

Rows are leaves of a binary tree for each group (say, a language), in a fixed
order; the groups' roots are the leaves of one more tree. A node's digest is the
SHA-256 of its children's, as text; the last node of a level may have one child.

Trees are stored in aligned subtrees (blocks) of ``LEVELS`` levels below their
root. A block lists its digests in van Emde Boas order: cut at half its height,
the upper part first, then the parts below it, each in the same order. Building
a block and reading the siblings of a leaf both find nodes by computing their
addresses, and stay within few cache lines or pages whatever their size. Block
roots are the leaves of the next blocks, until one is left. Spark spreads the
blocks, so no tree is ever in one task.
"""

from __future__ import annotations

from binascii import hexlify
from dataclasses import dataclass
from functools import reduce
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from talefinder.llm.places import numbered
from talefinder.session import new_work_dir

LEVELS = 10
BLOCK = 1 << LEVELS  # leaves in a block
DIGEST = 32  # bytes


def address(depth: int, index: np.ndarray, levels: int) -> np.ndarray:
    """Places, in van Emde Boas order, of the nodes ``index`` at ``depth`` of a full tree of ``levels`` levels."""
    place = np.zeros_like(index)
    while levels > 1:
        upper = levels // 2
        if depth < upper:
            levels = upper
        else:
            depth, levels = depth - upper, levels - upper
            place += (1 << upper) - 1 + (index >> depth) * ((1 << levels) - 1)
            index = index & ((1 << depth) - 1)
    return place


def subtree(leaves: bytes, levels: int) -> np.ndarray:
    """Digests of a tree with ``levels`` levels above its leaves, one per row; nodes without leaves are zero."""
    nodes = np.zeros(((2 << levels) - 1, DIGEST), np.uint8)
    own = leaves
    for depth in range(levels, -1, -1):
        width = len(own) // DIGEST
        nodes[address(depth, np.arange(width), levels + 1)] = np.frombuffer(own, np.uint8).reshape(-1, DIGEST)
        text = hexlify(own)
        own = b"".join([sha256(text[at : at + 4 * DIGEST]).digest() for at in range(0, len(text), 4 * DIGEST)])
    return nodes


def _levels(total: int) -> int:
    """Levels above the leaves in each block of a row of ``total`` nodes."""
    return min(LEVELS, (total - 1).bit_length())


def _build(members: pa.Table) -> pa.Table:
    members = members.sort_by("at")
    first = members.slice(0, 1).to_pylist()[0]
    nodes = subtree(b"".join(members["digest"].to_pylist()), _levels(first["total"]))
    row = {"tree": first["tree"], "block": first["block"], "n": len(members), "total": first["total"], "nodes": nodes.tobytes()}
    return pa.Table.from_pylist([row], pa.schema([("tree", pa.string()), *((c, pa.int64()) for c in ("block", "n", "total")), ("nodes", pa.binary())]))


def _steps(members: pa.Table, blocks: pa.Table) -> pa.Table:
    """Members of one block with the steps from them to the top: those within the block, then the block's own."""
    if not len(members):
        return members.append_column("steps", pa.array([], pa.string())).append_column("tree_root", pa.array([], pa.string()))
    block = blocks.to_pylist()[0]
    levels, width, at = _levels(block["total"]), block["n"], members["at"].to_numpy() % BLOCK
    nodes, steps = np.frombuffer(block["nodes"], np.uint8).reshape(-1, DIGEST), []
    for depth in range(levels, 0, -1):
        other = at ^ 1
        found = nodes[address(depth, np.minimum(other, width - 1), levels + 1)].tobytes().hex()
        sides = np.where(other >= width, "-", np.where(at & 1, "<", ">")).tolist()
        steps.append([side if side == "-" else side + found[i : i + 2 * DIGEST] for side, i in zip(sides, range(0, len(found), 2 * DIGEST))])
        at, width = at >> 1, (width + 1) // 2
    above = block["steps"]
    whole = ["".join(parts) + above for parts in zip(*steps)] if steps else [above] * len(members)
    return members.append_column("steps", pa.array(whole)).append_column("tree_root", pa.array([block["tree_root"]] * len(members)))


@dataclass
class Trees:
    """Trees over numbered leaves, one for each value of ``tree``; ``blocks`` has the written blocks, lowest first."""

    leaves: DataFrame
    blocks: list[DataFrame]

    def roots(self) -> DataFrame:
        """``(tree, digest)`` for each tree."""
        return reduce(DataFrame.unionByName, self.blocks).where(f"total <= {BLOCK}").select("tree", F.substring("nodes", 1, DIGEST).alias("digest"))

    def prove(self, tops: DataFrame) -> DataFrame:
        """The leaves with the ``steps`` of their proofs; ``tops`` has ``(tree, steps, tree_root)``, the steps from each tree's root on."""
        above = None
        for level in range(len(self.blocks) - 1, -1, -1):
            blocks = self.blocks[level]
            known = blocks.where(f"total <= {BLOCK}").join(tops, "tree")
            if above is not None:
                known = known.unionByName(blocks.where(f"total > {BLOCK}").join(above, ["tree", "block"]))
            members = self.leaves if level == 0 else self.blocks[level - 1].where(f"total > {BLOCK}").select("tree", F.col("block").alias("at"))
            members = members.withColumn("block", F.floor(F.col("at") / BLOCK))
            schema = f"{', '.join(f'`{c}` {kind}' for c, kind in members.dtypes)}, steps string, tree_root string"
            above = members.groupBy("tree", "block").cogroup(known.groupBy("tree", "block")).applyInArrow(_steps, schema)
            if level:
                above = above.drop("block").withColumnRenamed("at", "block")
        return above.drop("block")


_BLOCKS = "tree string, block long, n long, total long, nodes binary"


def plant(leaves: DataFrame, path: str) -> Trees:
    """Builds the trees over ``leaves``: rows of ``(tree, at, total, digest)`` and any other columns. Blocks are written below ``path``."""
    nodes, blocks = leaves.select("tree", "at", "total", "digest"), []
    most = leaves.agg(F.max("total")).first()[0] or 0
    while most > 1 or not blocks:
        grouped = nodes.withColumn("block", F.floor(F.col("at") / BLOCK)).groupBy("tree", "block")
        grouped.applyInArrow(_build, _BLOCKS).write.parquet(f"{path}/{len(blocks)}")
        blocks.append(leaves.sparkSession.read.schema(_BLOCKS).parquet(f"{path}/{len(blocks)}"))
        upper = F.ceil(F.col("total") / BLOCK)
        nodes = blocks[-1].select("tree", F.col("block").alias("at"), upper.alias("total"), F.substring("nodes", 1, DIGEST).alias("digest")).where("total > 1")
        most = -(-most // BLOCK)
    return Trees(leaves, blocks)


def row_digest(*values: Column) -> Column:
    """SHA-256, as text, of a row's values: ``-`` for a null, otherwise the value's length in UTF-8 bytes, a colon and the value."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def siblings_digest(steps: Column) -> Column:
    """SHA-256, as text, of all sibling digests of a proof."""
    return F.sha2(F.translate(steps, "<>-", ""), 256)


@F.pandas_udf(StringType())
def fold(leaf: pd.Series, steps: pd.Series) -> pd.Series:
    """The root that a leaf's digest and the steps of its proof lead to."""

    def root(own: str, steps: str) -> str:
        at = 0
        while at < len(steps):
            side, other = steps[at], steps[at + 1 : at + 1 + 2 * DIGEST]
            if side == "-":
                pair, at = own, at + 1
            else:
                pair, at = other + own if side == "<" else own + other, at + 1 + 2 * DIGEST
            own = sha256(pair.encode()).hexdigest()
        return own

    return pd.Series([root(*x) for x in zip(leaf, steps)], dtype=object)


def prove_rows(rows: DataFrame, group: str, key: str, leaf: str = "leaf") -> DataFrame:
    """Each row with its proof: ``subroot`` (its group's root), ``root`` and ``steps``.

    ``leaf`` names the column with the row's digest. Groups are ordered by their
    UTF-8 bytes, null first, and rows within a group by ``key``, then by digest;
    fully equal rows are leaves of their own. ``steps`` runs from the leaf
    to the root: ``<`` or ``>`` and the digest of the sibling to the left or
    right, ``-`` where there is none. An empty table has no proofs. All columns of
    ``rows`` pass through, so select few: they are shuffled with the digests.
    """
    path = new_work_dir(rows.sparkSession, "manifest")
    named = rows.select(
        F.struct("*").alias("row"), F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree"),
        F.col(key).alias("key"), F.unhex(leaf).alias("digest"),
    )
    groups = plant(numbered(named, "tree", "key", "digest"), f"{path}/groups")
    subroots = groups.roots().select(F.lit("").alias("tree"), F.col("tree").alias("member"), "digest")
    top = plant(numbered(subroots, "tree", "member"), f"{path}/top")
    root = top.roots().select(F.lower(F.hex("digest"))).first()
    ends = top.prove(top.roots().select("tree", F.lit("").alias("steps"), F.lit("").alias("tree_root")))
    proved = groups.prove(ends.select(F.col("member").alias("tree"), "steps", F.lower(F.hex("digest")).alias("tree_root")))
    return proved.select("row.*", F.col("tree_root").alias("subroot"), F.lit(root[0] if root else None).cast("string").alias("root"), "steps")
