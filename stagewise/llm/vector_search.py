"""Exact nearest vectors by integer inner product, with branch and bound over blocks of dimensions.

Components are first floored to 1/64 steps, so that scores are whole numbers and ties are real.  Queries
are dealt into groups and candidates into slices; a task streams one slice past one group of queries and keeps
each query's best so far.  A batch of candidates is laid out by dimension.  After each block of dimensions, a candidate
stays only if its score so far plus the most that the remaining dimensions can add reaches some query's worst kept score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

MATCHES = 20
STEPS = 64
BLOCK_DIMENSIONS = 16
#: Queries of a group, about, and candidates that are compared at a time.
GROUP_QUERIES = 1024
CANDIDATES_AT_ONCE = 2048


class BestMatches:
    """The ``count`` best candidates so far of a group of queries of equal length."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, count: int) -> None:
        self.ids, self.count = ids, count
        self.vectors = vectors
        self.rest = [np.linalg.norm(vectors[:, at:], axis=1) for at in range(0, vectors.shape[1], BLOCK_DIMENSIONS)] + [np.zeros(len(ids))]
        self.scores = np.full((len(ids), count), -np.inf)
        self.found = np.full((len(ids), count), np.iinfo(np.int64).max)

    def offer(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        columns = np.ascontiguousarray(vectors.T)
        scores = np.zeros((len(self.ids), len(ids)))
        worst = self.scores[:, -1]
        for k, at in enumerate(range(0, len(columns), BLOCK_DIMENSIONS)):
            scores += self.vectors[:, at:at + BLOCK_DIMENSIONS] @ columns[at:at + BLOCK_DIMENSIONS]
            rest = np.linalg.norm(columns[at + BLOCK_DIMENSIONS:], axis=0) * (1 + 1e-9)
            alive = (scores + np.outer(self.rest[k + 1], rest) >= worst[:, None]).any(axis=0)
            if alive.mean() < 0.8:
                ids, columns, scores = ids[alive], columns[:, alive], scores[:, alive]
        scores[self.ids[:, None] == ids] = -np.inf
        rows = np.flatnonzero((scores >= worst[:, None]).any(axis=1)) if len(ids) else []
        for row in rows:
            fits = scores[row] >= worst[row]
            all_scores, all_ids = np.append(self.scores[row], scores[row, fits]), np.append(self.found[row], ids[fits])
            order = np.lexsort((all_ids, -all_scores))[:self.count]
            self.scores[row], self.found[row] = all_scores[order], all_ids[order]

    def rows(self) -> pa.RecordBatch:
        real = self.scores > -np.inf
        return pa.record_batch([pa.array(np.broadcast_to(self.ids[:, None], real.shape)[real]), pa.array(self.found[real]),
                                pa.array(self.scores[real].astype(np.int64))], ["query_id", "vec_id", "score"])


def nearest_vectors(queries: DataFrame, candidates: DataFrame, count: int = MATCHES) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: each query's ``count`` best candidates but itself, ties to the smaller id.

    Both inputs have ``vec_id`` and ``embedding``.  Rows with a null id, and vectors that are null or empty or hold a null or a
    non-finite component, take no part.  Vectors meet only those of their own length.  Scores are exact below 2^53.
    """
    spark = queries.sparkSession
    sound = F.expr("vec_id is not null and size(embedding) > 0 and forall(embedding, x -> x is not null and abs(double(x)) < double('inf') and not isnan(x))")
    queries, candidates = (x.where(sound).select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding")) for x in (queries, candidates))
    groups = max(1, -(-queries.count() // GROUP_QUERIES))
    slices = max(1, -(-int(spark.conf.get("spark.sql.shuffle.partitions")) // groups))

    def dealt(rows: DataFrame, part: int, group, piece) -> DataFrame:
        return rows.withColumn("group", group).withColumn("slice", piece).select(F.size("embedding").alias("length"), "group", "slice", F.lit(part).alias("part"), "vec_id", "embedding")

    def every(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def own(n: int):
        return F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")

    rows = dealt(queries, 0, own(groups), every(slices)).union(dealt(candidates, 1, every(groups), own(slices)))
    keys = ["length", "group", "slice"]
    rows = rows.repartition(groups * slices, *keys).sortWithinPartitions(*keys, "part", "vec_id")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, ids, vectors, best = None, [], [], None
        for batch in batches:
            marks = np.stack([batch.column(k).to_numpy() for k in range(4)], axis=1)
            cuts = [0, *(np.flatnonzero((marks[1:] != marks[:-1]).any(axis=1)) + 1).tolist(), len(marks)]
            for start, stop in zip(cuts, cuts[1:]):
                key, part = tuple(marks[start, :3]), marks[start, 3]
                run = batch.slice(start, stop - start)
                if key != at:
                    if best is not None:
                        yield best.rows()
                    at, ids, vectors, best = key, [], [], None
                names, values = run.column("vec_id").to_numpy(), np.floor(STEPS * run.column("embedding").flatten().to_numpy().reshape(len(run), -1))
                if part == 0:
                    ids.append(names)
                    vectors.append(values)
                elif ids:
                    best = best or BestMatches(np.concatenate(ids), np.concatenate(vectors), count)
                    for k in range(0, len(names), CANDIDATES_AT_ONCE):
                        best.offer(names[k:k + CANDIDATES_AT_ONCE], values[k:k + CANDIDATES_AT_ONCE])
        if best is not None:
            yield best.rows()

    found = rows.mapInArrow(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
