"""Merkle manifest of a dataset: one digest for all rows, and for every row the proof that it belongs to it.

Rows are leaves of one tree for each source, in the order of their ids.  Every three neighbouring nodes have a parent,
and the roots of the sources are the leaves of a last tree.  A tree is persistent: a changed leaf makes a new version that
copies the ancestors of this leaf and shares all other nodes.

Trees are cut into aligned blocks of 3^8 leaves, each worked on in one task.  The tops of the blocks are the leaves of
the same tree's upper part, which is cut into blocks in turn.  What a version needs from above its block is the siblings
on the way up, so that it goes on to the root without meeting other versions.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardfolio.operators.ordering import rank_within_groups
from cardfolio.session import cut_lineage

FANOUT = 3
HEIGHT = 8
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
PATH = "array<struct<before:string,after:string>>"


def row_digest(columns: Sequence[str]) -> Column:
    """SHA-256 of all values, each with its length before it; a null is told from any value."""
    texts = [F.col(name).cast("string") for name in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def parent(*nodes: str) -> str:
    return sha256("".join(nodes).encode()).hexdigest()


def grow(nodes: list[str], height: int) -> list[list[str]]:
    """All nodes above ``nodes``, level by level; the last parent of a level may have fewer children, even one."""
    levels = [nodes]
    for _ in range(height):
        below = levels[-1]
        levels.append([parent(*below[i:i + FANOUT]) for i in range(0, len(below), FANOUT)])
    return levels


def siblings(levels: list[list[str]], place: int) -> list[tuple[str, str]]:
    """On each level on the way up from a leaf, the siblings before and after it, as one text each."""
    path = []
    for level in levels[:-1]:
        first = place - place % FANOUT
        path.append(("".join(level[first:place]), "".join(level[place + 1:first + FANOUT])))
        place //= FANOUT
    return path


def copied_nodes(node: str, path: list[tuple[str, str]]) -> list[str]:
    """The ancestors that a version with this leaf has for its own, up to its root; siblings are shared."""
    copies = [node]
    for before, after in path:
        copies.append(parent(before, copies[-1], after))
    return copies


def in_blocks(nodes: DataFrame, height: int) -> DataFrame:
    return nodes.withColumn("block", F.floor(F.col("place") / FANOUT**height))


def paths_above(nodes: DataFrame, height: int) -> DataFrame:
    """``tree``, ``block``, ``levels`` that the block has, the ``path`` from its top to the root, and the ``root``.

    ``nodes`` has ``tree``, ``place`` (from 0, without gaps) and ``node``.
    """
    def top(frame: pd.DataFrame) -> pd.DataFrame:
        levels = grow(frame.sort_values("place")["node"].tolist(), height)
        alone = next(i for i, level in enumerate(levels) if len(level) == 1)
        return pd.DataFrame({"tree": frame["tree"][:1], "block": frame["block"][:1], "top": levels[-1],
                             "only_top": levels[alone], "only_levels": [alone]})

    tops = cut_lineage(in_blocks(nodes, height).groupBy("tree", "block").applyInPandas(
        top, "tree string, block bigint, top string, only_top string, only_levels int"))
    taller = tops.filter("block = 1").select("tree")  # trees of several blocks
    small = tops.join(taller, "tree", "left_anti").select(
        "tree", "block", F.col("only_levels").alias("levels"), F.array().cast(PATH).alias("path"),
        F.col("only_top").alias("root"))
    if taller.isEmpty():
        return small
    upper = tops.join(taller, "tree", "left_semi").select("tree", F.col("block").alias("place"), F.col("top").alias("node"))
    upper = with_paths(upper, paths_above(upper, height), height)
    return small.unionByName(upper.select("tree", F.col("place").alias("block"), F.lit(height).alias("levels"), "path",
                                          "root"))


def paths_of(frame: pd.DataFrame, above: pd.DataFrame) -> tuple[pd.DataFrame, pd.Series, list[list[tuple[str, str]]]]:
    """The nodes of a block in order, what is told of the block, and each node's siblings all the way up."""
    frame, block = frame.sort_values("place"), above.iloc[0]
    levels = grow(frame["node"].tolist(), int(block["levels"]))
    upper = [(p["before"], p["after"]) for p in block["path"]]
    return frame, block, [siblings(levels, i) + upper for i in range(len(frame))]


def with_paths(nodes: DataFrame, blocks: DataFrame, height: int) -> DataFrame:
    """``tree``, ``place``, ``root`` and the ``path`` to it of every node."""
    def follow(frame: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        frame, block, paths = paths_of(frame, above)
        return frame[["tree", "place"]].assign(
            path=[[{"before": b, "after": a} for b, a in path] for path in paths], root=block["root"])

    return (in_blocks(nodes, height).groupBy("tree", "block").cogroup(blocks.groupBy("tree", "block"))
            .applyInPandas(follow, f"tree string, place bigint, path {PATH}, root string"))


def prove_rows(leaves: DataFrame, height: int) -> DataFrame:
    """Place every row in the tree of its source, and follow its version of the tree to the root.

    ``leaves`` has ``doc_id``, ``source``, ``leaf`` (the digest on record) and ``found`` (the digest of the row as it is
    now); the result is that of ``audit_rows``.
    """
    # A sign before every name tells an empty one from null, and keeps the order.
    tree = F.coalesce(F.concat(F.lit("."), "source"), F.lit(""))
    ranked = rank_within_groups(leaves.select(tree.alias("tree"), "doc_id", F.col("leaf").alias("node"), "found"),
                                ["tree"], ["doc_id", "node", "found"], "place")
    # As text, ids pass through pandas unrounded beside nulls.
    ranked = cut_lineage(ranked.withColumns({"place": F.col("place") - 1, "doc_id": F.col("doc_id").cast("string")}))
    blocks = cut_lineage(paths_above(ranked.select("tree", "place", "node"), height))
    roots = rank_within_groups(blocks.groupBy("tree").agg(F.first("root").alias("node")), [], ["tree"], "place")
    roots = cut_lineage(roots.select(F.lit("").alias("tree"), F.col("tree").alias("source"), "node",
                                     (F.col("place") - 1).alias("place")))
    last = with_paths(roots, paths_above(roots.drop("source"), height), height)
    last = roots.join(last, "place").select(F.col("source").alias("tree"), last["path"].alias("last"),
                                            last["root"].alias("all"))
    blocks = blocks.join(last, "tree").select("tree", "block", "levels", F.col("root").alias("subroot"),
                                              F.concat("path", "last").alias("path"), F.col("all").alias("root"))

    def prove(frame: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        frame, block, paths = paths_of(frame, above)
        return pd.DataFrame({
            "doc_id": frame["doc_id"], "leaf": frame["node"], "subroot": block["subroot"], "root": block["root"],
            "proof_sha256": [parent(*(s for both in path for s in both)) for path in paths],
            "folded_root": [copied_nodes(node, path)[-1] for node, path in zip(frame["found"], paths)]})

    proved = in_blocks(ranked, height).groupBy("tree", "block").cogroup(blocks.groupBy("tree", "block")).applyInPandas(
        prove, "doc_id string, leaf string, subroot string, root string, proof_sha256 string, folded_root string")
    return proved.withColumns({"doc_id": F.col("doc_id").cast(leaves.schema["doc_id"].dataType),
                               "verified": F.col("folded_root") == F.col("root")})


def audit_rows(docs: DataFrame, found: dict[str, str] | None = None, columns: Sequence[str] = COLUMNS,
               height: int = HEIGHT) -> DataFrame:
    """The manifest of ``docs``, and whether each row, as it is found now, still belongs to it.

    The values of ``columns`` are on record.  ``found`` names, for those that may have changed since, the column of
    ``docs`` that holds what is there now.  Gives for each row ``doc_id``, ``leaf`` (the digest on record), ``subroot`` (of
    its source), ``root`` (of all), ``proof_sha256`` (of all siblings on the way up), ``folded_root`` (of the version with
    the row as found) and ``verified``, whether this is the root on record.

    A null value differs from an empty one.  Rows without a source form a source of their own, before all others; null ids
    come first, and rows that repeat an id stand side by side, ordered by digest.  An empty table gives no rows.
    A block has 3^``height`` leaves.
    """
    now = [(found or {}).get(name, name) for name in columns]
    return prove_rows(docs.select("doc_id", "source", row_digest(columns).alias("leaf"), row_digest(now).alias("found")),
                      height)
