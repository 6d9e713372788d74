"""Which openings conversations share, as a trie of turns, and how many words each shared opening repeats.

Identical conversations collapse into one weighted sequence first.  Sequences that open
another one are told apart from leaves by an anti-join, and only the prefixes of the weighted sequences are
aggregated.  A prefix is known by its depth and two 64-bit sums over its turns' hashes and places.

A word is a run of characters other than space and 0x09-0x0D.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagewise.llm.ordered_groups import in_ranges, running
from stagewise.llm.tables import stored

NODE = ["depth", "a", "b"]
PARENT = ["depth - 1 as depth", "a ^ turn_a as a", "b ^ turn_b as b"]
#: Ids that one piece of an end list spans.
IDS_IN_PIECE = 512


def digest_turns(conversations: DataFrame) -> DataFrame:
    """``(conv_id, place, a, b, words)`` for every turn: its place from 1, two hashes of role and text, and its words.

    Turns go by ``turn``, null first.  Equal numbers go by role and text, and repeated rows are turns of their own.
    A null role or text is empty.
    """
    role, text = F.coalesce(F.col("role"), F.lit("")), F.coalesce(F.col("text"), F.lit(""))
    turns = conversations.select(
        "conv_id", "turn", F.substring(role, 1, 64).alias("role"), F.substring(text, 1, 64).alias("opening"),
        F.xxhash64(F.lit(1), role, text).alias("a"), F.xxhash64(F.lit(2), role, text).alias("b"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"))
    order = ["turn", "role", "opening", "a", "b"]
    turns = running(in_ranges(turns, "conv_id", order), "conv_id", order, {"place": F.lit(1)})
    return stored(turns.select("conv_id", "place", "a", "b", "words"))


def _prefixes(turns: DataFrame, ids: DataFrame) -> DataFrame:
    """Every conversation's prefixes, the empty one included, each with the hashes of its last turn."""
    empty = ids.select("conv_id", *[F.lit(0).cast("long").alias(c) for c in ("place", "a", "b", "words")]).distinct()
    rows = in_ranges(turns.where("place > 0").select(empty.columns).union(empty), "conv_id", ["place"])
    rows = running(rows, "conv_id", ["place"], {"depth": F.when(F.col("place") > 0, 1).otherwise(0)})
    marks = {f"turn_{c}": F.when(F.col("place") > 0, F.xxhash64("depth", c)).otherwise(0) for c in ("a", "b")}
    rows = rows.withColumns(marks).drop("a", "b")
    rows = running(rows, "conv_id", ["place"], {"a": F.col("turn_a"), "b": F.col("turn_b")}, total=F.bit_xor, add=Column.bitwiseXOR)
    return stored(rows.select("conv_id", "place", "part", *NODE, "turn_a", "turn_b", "words"))


def _end_digests(ends: DataFrame) -> DataFrame:
    """The SHA-256 of each sequence's conversation ids, ascending and joined by commas.

    Tasks join ids to pieces of bounded length.  A digest needs its pieces in turn, so one task reads all
    pieces of a sequence, but holds only a batch of them.
    """
    ids = F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string"))
    pieces = ends.groupBy(*NODE, F.floor(F.col("conv_id") / IDS_IN_PIECE).alias("piece")).agg(F.array_join(ids, ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for *key, ids in zip(*[batch.column(c).to_pylist() for c in (*NODE, "ids")]):
                if key == node:
                    state.update(b"," + ids.encode())
                    continue
                if node:
                    done.append((*node, state.hexdigest()))
                node, state = key, hashlib.sha256(ids.encode())
            yield _rows(done)
        if node:
            yield _rows([(*node, state.hexdigest())])

    def _rows(done: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*done)) or [[]] * 4
        return pa.record_batch([pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 3 + [pa.string()])], [*NODE, "ends_sha256"])

    pieces = pieces.repartition(*NODE).sortWithinPartitions(*NODE, "piece").select(*NODE, "ids")
    return pieces.mapInArrow(digest, "depth long, a long, b long, ends_sha256 string")


def prefix_trie(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """One row for each distinct opening of the conversations in ``turns``, as :func:`digest_turns` returns them.

    Gaps between a conversation's places don't matter.  ``ids`` lists all conversations, if some may have no turns.
    Of a node, ``conv_id`` (its smallest member) and ``depth`` are the key.  ``parent_conv_id`` is the parent's, ``n_convs``
    counts members, ``n_children`` and ``n_leaves`` nodes.  ``saved_tokens`` is what storing the node and all below
    it once saves, in words.  ``ends_sha256`` digests the ids of the conversations that end there.  An empty
    table has no nodes.
    """
    prefixes = _prefixes(turns, ids if ids is not None else turns)
    ends = stored(prefixes.groupBy("conv_id").agg(F.max(F.struct(*NODE)).alias("end")).select("conv_id", "end.*"))
    sequences = stored(ends.groupBy(*NODE).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("members")))
    openings = prefixes.where("depth > 0").selectExpr(*PARENT).distinct()
    leaves = sequences.join(openings, NODE, "left_anti").select("conv_id", F.lit(1).alias("leaf"))
    sequences = stored(sequences.select("conv_id", "members").join(leaves, "conv_id", "left"))

    paths = stored(prefixes.join(sequences, "conv_id"))
    nodes = stored(paths.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.sum("members").alias("n_convs"), F.coalesce(F.sum("leaf"), F.lit(0)).alias("n_leaves"),
        *[F.max(c).alias(c) for c in ("turn_a", "turn_b", "words")]))
    # a node's saving stands on the path of its smallest member, so that each path totals what lies below every prefix
    saved = nodes.select("conv_id", "depth", ((F.col("n_convs") - 1) * F.col("words")).alias("saved"))
    below = stored(paths.select("part", "place", "conv_id", *NODE).join(saved, ["conv_id", "depth"], "left"))
    below = running(below, "conv_id", ["place"], {"saved_tokens": F.coalesce("saved", F.lit(0))}, backwards=True)
    below = below.groupBy(*NODE).agg(F.sum("saved_tokens").alias("saved_tokens"))

    inner = nodes.where("depth > 0")
    children = inner.selectExpr(*PARENT).groupBy(*NODE).agg(F.count("*").alias("n_children"))
    parents = nodes.where("depth > 0").select(*NODE, F.col("conv_id").alias("parent_conv_id"))
    top = nodes.where("depth = 0").select(F.lit(1).alias("depth"), F.col("conv_id").alias("root_id"))  # one row, and often the most children
    up = inner.where("depth > 1").selectExpr("conv_id", "depth as own_depth", *PARENT).join(parents, NODE)
    up = up.select("conv_id", F.col("own_depth").alias("depth"), "parent_conv_id")
    up = up.union(inner.where("depth = 1").join(F.broadcast(top), "depth").select("conv_id", "depth", "root_id"))

    trie = nodes.join(below, NODE).join(children, NODE, "left").join(_end_digests(ends), NODE, "left").join(up, ["conv_id", "depth"], "left")
    return trie.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))


def conversation_trie(conversations: DataFrame) -> DataFrame:
    """The trie of a table of ``conv_id, turn, role, text``; see :func:`prefix_trie`."""
    return prefix_trie(digest_turns(conversations))
