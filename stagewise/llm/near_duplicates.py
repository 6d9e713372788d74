"""Near-duplicate documents by SimHash fingerprints and vantage-point partitions.

A fingerprint holds the majority bits of the XXH64 hashes of a text's word shingles.  Documents
whose fingerprints differ in few bits are linked, and links chain into groups.

Finding the links must not compare all fingerprints.  Random 64-bit fingerprints lie about 32 bits
apart, where a ball around a vantage point prunes little, so the search runs in a forest: with
``max_bits`` differing bits and ``max_bits + 2`` blocks of bits, two blocks agree, and each pair of
blocks roots one set of trees.  A root that is still large is partitioned by Hamming distance to its
vantage point.  By the triangle inequality two fingerprints within ``max_bits`` lie in rings at most
``max_bits`` apart, so only such rings meet.  Within a cell the same bound prunes the search.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagewise.llm.batches import map_texts, text_bytes
from stagewise.llm.components import smallest_reachable
from stagewise.llm.tables import stored

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
#: Fingerprints of one cell of a tree that meet in one task.
CELL_ROWS = 4096
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def fingerprint(text: bytes, size: int = SHINGLE_WORDS) -> int:
    """The SimHash of UTF-8 ``text``: 0 without words, the whole sequence as one shingle if it is shorter."""
    words = text.translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    count = max(1, len(words) - size + 1)
    starts = np.append(-1, gaps)[:count] + 1
    ends = np.append(gaps, len(joined))[-count:]
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(joined[a:b], HASH_SEED) for a, b in zip(starts.tolist(), ends.tolist())])
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 8 * 255 * 64):
        part = np.frombuffer(hashes[at:at + 8 * 255 * 64], np.uint8)
        part = np.pad(part, (0, -len(part) % (8 * 255)))
        ones += np.unpackbits(part).reshape(-1, 255, 64).sum(axis=1, dtype=np.uint8).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > count).tobytes(), "big")


def fingerprints(docs: DataFrame, size: int = SHINGLE_WORDS, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, bits)`` with the fingerprint as a signed 64-bit number, one row per row of ``docs``."""

    def build(batch: pa.RecordBatch) -> pa.RecordBatch:
        data, cuts = text_bytes(batch.column("text"))
        data = data.tobytes()
        found = np.array([fingerprint(data[a:b], size) for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist())], np.uint64)
        return pa.record_batch([batch.column("doc_id"), pa.array(found.view(np.int64))], ["doc_id", "bits"])

    rows = docs.select(docs[doc_id].cast("long").alias("doc_id"), docs[text].alias("text"))
    return map_texts(rows, build, "doc_id long, bits long")


def _masks(max_bits: int) -> list[int]:
    edges = [64 * k // (max_bits + 2) for k in range(max_bits + 3)]
    blocks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])]
    return [int(np.uint64(a | b).astype(np.int64)) for a, b in combinations(blocks, 2)]


def spanning_links(bits: np.ndarray, nodes: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """For each group of fingerprints that links chain together, its nodes and the first of them.

    The rows are sorted by distance to a vantage point, so that a fingerprint meets only
    the slice whose distance differs from its own by ``max_bits`` or less.
    """
    order = np.argsort(np.bitwise_count(bits ^ bits[0]), kind="stable")
    bits, nodes = bits[order], nodes[order]
    distance = np.bitwise_count(bits ^ bits[0]).astype(np.int64)
    low = np.searchsorted(distance, distance - max_bits)
    high = np.searchsorted(distance, distance + max_bits, side="right")
    group = np.full(len(bits), -1)
    for root in range(len(bits)):
        if group[root] >= 0:
            continue
        group[root] = root
        waiting = [root]
        while waiting:
            at = waiting.pop()
            span = slice(low[at], high[at])
            near = (group[span] < 0) & (np.bitwise_count(bits[span] ^ bits[at]) <= max_bits)
            found = np.flatnonzero(near) + low[at]
            group[found] = root
            waiting.extend(found.tolist())
    linked = group != np.arange(len(bits))
    return nodes[linked], nodes[group[linked]]


def near_links(points: DataFrame, max_bits: int = MAX_BITS, cell_rows: int = CELL_ROWS) -> DataFrame:
    """Links ``(node, other)`` that join all ``points(node, bits)`` within ``max_bits`` of each other, directly or in chains."""
    roots = F.array(*[F.struct(F.lit(k).alias("tree"), F.col("bits").bitwiseAND(F.lit(m)).alias("root")) for k, m in enumerate(_masks(max_bits))])
    members = points.select("node", "bits", F.inline(roots))
    trees = members.groupBy("tree", "root").agg(F.count("*").alias("n"), F.min("bits").alias("vantage")).where("n > 1")
    members = members.join(trees, ["tree", "root"]).withColumn("ring", F.bit_count(F.col("bits").bitwiseXOR(F.col("vantage"))))
    members = stored(members.select("tree", "root", "n", "ring", "node", "bits"))
    small, large = members.where(F.col("n") <= cell_rows), members.where(F.col("n") > cell_rows)
    pieces = large.groupBy("tree", "root", "ring").agg(F.ceil(F.count("*") / cell_rows).cast("int").alias("pieces"))
    pieces = pieces.groupBy("tree", "root").agg(F.collect_list(F.struct("ring", "pieces")).alias("rings"))  # 65 rings at most
    own = F.struct("ring", F.pmod(F.xxhash64("bits"), F.expr("filter(rings, r -> r.ring = ring)[0].pieces")).cast("int").alias("piece"))
    meets = F.expr(f"flatten(transform(filter(rings, r -> abs(r.ring - ring) <= {max_bits}), "
                   "r -> transform(sequence(0, r.pieces - 1), p -> named_struct('ring', r.ring, 'piece', p))))")
    large = large.join(pieces, ["tree", "root"]).select("tree", "root", "node", "bits", own.alias("own"), F.explode(meets).alias("met"))
    cells = F.struct(F.least("own", "met").alias("a"), F.greatest("own", "met").alias("b"))
    whole = F.struct(*[F.struct(F.lit(0).alias("ring"), F.lit(0).alias("piece")).alias(x) for x in "ab"])
    members = small.select("tree", "root", whole.alias("cell"), "node", "bits").union(
        large.select("tree", "root", cells.alias("cell"), "node", "bits"))
    cells = members.groupBy("tree", "root", "cell").agg(F.collect_list("bits").alias("bits"), F.collect_list("node").alias("nodes")).where("size(bits) > 1")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(np.zeros(0, np.int64),) * 2]
            for k in range(len(batch)):
                bits, nodes = (batch.column(x)[k].values.to_numpy() for x in ("bits", "nodes"))
                found.append(spanning_links(bits.view(np.uint64), nodes, max_bits))
            yield pa.record_batch([pa.array(np.concatenate(x)) for x in zip(*found)], ["node", "other"])

    return cells.select("bits", "nodes").mapInArrow(link, "node long, other long")


def near_duplicate_groups(docs: DataFrame, size: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                          doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, fingerprint, component_id)``: each document's group, named by its smallest doc_id.

    Equal fingerprints are one point of the search, however many documents share them.  Null and
    empty texts have fingerprint zero and form a group like any other; rows without an id are left out.
    """
    marks = stored(fingerprints(docs.where(docs[doc_id].isNotNull()), size, doc_id, text))
    points = stored(marks.groupBy("bits").agg(F.min("doc_id").alias("node")))
    groups = smallest_reachable(near_links(points, max_bits))
    points = points.join(groups, "node", "left").select("bits", F.coalesce("component", "node").alias("component_id"))
    return marks.join(points, "bits").select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def without_near_duplicates(docs: DataFrame, size: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one document of each group: the one with the smallest doc_id."""
    groups = near_duplicate_groups(docs, size, max_bits)
    return docs.join(groups.where("doc_id = component_id").select("doc_id"), "doc_id", "left_semi")
