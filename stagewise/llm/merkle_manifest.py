"""A manifest of digests that proves each document's state, and the proofs of all documents at once.

Each source has a tree: its documents' digests by ascending id, where every three consecutive nodes make one of
the level above, down to a single node.  These subroots, ordered by source, make one more tree, whose
top is the root of the table.  All digests are SHA-256, of the parts' hexadecimal text.

Trees are cut into blocks of 3 ** ``LEVELS`` leaves, so that a task works on a bounded part of even the largest
source.  To prove its documents, a block lists the nodes outside it that their paths meet, fetches this smallest
set in one join, derives all nodes within the block itself, and expands each document's proof from both.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagewise.llm.ordered_groups import in_ranges, running
from stagewise.llm.tables import stored

RUN = 3
#: Levels that a task makes by itself.
LEVELS = 7
NODES = "tree string, level int, index long, digest string, top boolean, count long"


def document_digest(*values: Column) -> Column:
    """The SHA-256 of ``values``, each with its length in bytes in front; null is not the empty text."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _rise(nodes: list[str], levels: int | None) -> list[list[str]]:
    """``nodes`` and so many levels above them, or all levels up to a single node."""
    made = [nodes]
    while len(made[-1]) > 1 if levels is None else len(made) <= levels:
        made.append([_digest(*made[-1][k:k + RUN]) for k in range(0, len(made[-1]), RUN)])
    return made


def _path(index: int, count: int) -> Iterator[tuple[int, int, int]]:
    """For each level from one of ``count`` nodes to the top: where its run begins, its own place, and the run's end."""
    while count > 1:
        first = index - index % RUN
        yield first, index, min(first + RUN, count)
        index, count = index // RUN, -(-count // RUN)


def _make_nodes(leaves: DataFrame, largest: int, levels: int, all_levels: bool = False) -> DataFrame:
    """Nodes of the trees over ``leaves(tree, index, digest, count)``, made in blocks, so many ``levels`` at a time.

    Without ``all_levels``, the nodes that a block of leaves can derive by itself are left out.
    """

    def made_from(level: int):
        def rise(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
            rows = rows.sort_by("index")
            count, (tree, block) = rows["count"][0].as_py(), (k.as_py() for k in key)
            more = count > RUN ** (level + levels)
            made = _rise(rows["digest"].to_pylist(), levels if more else None)
            lowest = 1 if level else 0 if all_levels else len(made) - 1
            out = [(tree, level + k, block * RUN ** (levels - k) + i, digest, not more and k == len(made) - 1, count)
                   for k in range(lowest, len(made)) for i, digest in enumerate(made[k])]
            columns = zip(zip(*out), [pa.string(), pa.int32(), pa.int64(), pa.string(), pa.bool_(), pa.int64()])
            return pa.table([pa.array(c, t) for c, t in columns], ["tree", "level", "index", "digest", "top", "count"])

        return rise

    found, level = None, 0
    while found is None or RUN ** level < largest:
        nodes = leaves.select("tree", "index", "digest", "count", F.floor(F.col("index") / RUN ** levels).alias("block"))
        made = stored(nodes.groupBy("tree", "block").applyInArrow(made_from(level), NODES))
        found = found.union(made) if found else made
        level += levels
        leaves = made.where((F.col("level") == level) & ~F.col("top"))
    return found


def _wanted(blocks: DataFrame, trees: int, levels: int) -> DataFrame:
    """The nodes outside each block that the proofs of its documents need: beside its path to the root."""

    def listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for tree, block, count, rank in batch.itertuples(index=False):
                paths = [(tree, levels, _path(block, -(-count // RUN ** levels))), ("", 0, _path(rank, trees))]
                out += [(tree, block, of, level, node) for of, lowest, path in paths for level, (first, own, end) in enumerate(path, lowest)
                        for node in range(first, end) if node != own]
            yield pd.DataFrame(out, columns=["for_tree", "block", "tree", "level", "index"])

    return blocks.select("tree", "block", "count", "rank").mapInPandas(listed, "for_tree string, block long, tree string, level int, index long")


def prove_documents(documents: DataFrame, levels: int = LEVELS) -> DataFrame:
    """Each document's place in the manifest, and whether the copy at hand is the one in it.

    ``documents`` have ``doc_id``, ``source``, ``leaf`` (the digest in the manifest) and ``presented`` (that of the copy at
    hand), digests as of :func:`document_digest`.  Documents without a source make a tree of their own, which comes
    first; rows with equal ids go by digest.  Returns ``doc_id``, ``leaf``, ``subroot``, ``root``,
    ``proof_sha256`` (of all siblings on the way up), ``folded_root`` (what the copy at hand leads to) and ``verified``.
    An empty table gives no rows.  A task makes so many ``levels`` by itself.
    """
    tree = F.coalesce(F.concat(F.lit("1"), F.col("source")), F.lit("0"))
    rows = in_ranges(documents.select(tree.alias("tree"), "doc_id", "leaf", F.nullif("presented", "leaf").alias("presented")), "tree", ["doc_id", "leaf"])
    rows = running(rows, "tree", ["doc_id", "leaf"], {"place": F.lit(1)}).drop("part")
    sizes = rows.groupBy("tree").agg(F.count("*").alias("count")).withColumn("all", F.lit(""))
    sizes = stored(running(in_ranges(sizes, "all", ["tree"]), "all", ["tree"], {"rank": F.lit(1)}).select("tree", "count", (F.col("rank") - 1).alias("rank")))
    trees, largest = sizes.agg(F.count("*"), F.coalesce(F.max("count"), F.lit(0))).first()
    leaves = stored(rows.join(sizes, "tree").withColumn("index", F.col("place") - 1).drop("place"))

    nodes = _make_nodes(leaves.withColumnRenamed("leaf", "digest"), largest, levels)
    subroots = nodes.where("top").drop("count").join(sizes, "tree").select(F.lit("").alias("tree"), F.col("rank").alias("index"), "digest", F.lit(trees).cast("long").alias("count"))
    upper = _make_nodes(subroots, trees, levels, all_levels=True)
    root = upper.where("top").select(F.col("digest").alias("root"))

    leaves = leaves.withColumn("block", F.floor(F.col("index") / RUN ** levels))
    blocks = leaves.where(F.col("index") % RUN ** levels == 0)
    fetched = _wanted(blocks, trees, levels).join(nodes.union(upper).select("tree", "level", "index", "digest"), ["tree", "level", "index"])

    def expand(mine: pa.Table, outside: pa.Table) -> pa.Table:
        mine = mine.sort_by("index")
        count, rank, block = (mine[c][0].as_py() for c in ("count", "rank", "block"))
        made = _rise(mine["leaf"].to_pylist(), levels if count > RUN ** levels else None)
        known = dict(zip(zip(*[outside[c].to_pylist() for c in ("tree", "level", "index")]), outside["digest"].to_pylist()))
        own_tree = mine["tree"][0].as_py()
        shared = []  # what stands before and after the path's node on each level above the block
        for of, lowest, path in ((own_tree, levels, _path(block, -(-count // RUN ** levels))), ("", 0, _path(rank, trees))):
            if not of:
                below = len(shared)
            for level, (first, own, end) in enumerate(path, lowest):
                shared.append(tuple("".join(known[of, level, k] for k in side) for side in (range(first, own), range(own + 1, end))))
        subroot = made[-1][0]
        for before, after in shared[:below]:
            subroot = _digest(before, subroot, after)
        above = "".join(before + after for before, after in shared)
        proofs, folded = [], []
        for index, (leaf, presented) in enumerate(zip(made[0], mine["presented"].to_pylist())):
            node, siblings = presented or leaf, []
            for nodes in made[:-1]:
                first = index - index % RUN
                before, after = "".join(nodes[first:index]), "".join(nodes[index + 1:first + RUN])
                siblings += before, after
                node, index = _digest(before, node, after), index // RUN
            for before, after in shared:
                node = _digest(before, node, after)
            proofs.append(_digest(*siblings, above))
            folded.append(node)
        return pa.table([mine["doc_id"], mine["leaf"], pa.array([subroot] * len(mine)), pa.array(proofs), pa.array(folded)],
                        ["doc_id", "leaf", "subroot", "proof_sha256", "folded_root"])

    proofs = leaves.groupBy("tree", "block").cogroup(fetched.groupBy("for_tree", "block")).applyInArrow(
        expand, "doc_id long, leaf string, subroot string, proof_sha256 string, folded_root string")
    return proofs.join(F.broadcast(root)).select("doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
