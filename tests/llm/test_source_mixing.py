"""The mix of sources: targets by hand, exact shares, nothing dealt twice, and the same mix again."""

from __future__ import annotations

import numpy as np
import pytest

from stagewise.llm import source_mixing as mixing

DOCS = "doc_id long, source string, text string, size string"


@pytest.fixture(scope="module")
def docs(spark):
    random = np.random.default_rng(2)
    rows = [(k, ["a", "b", "c", None][min(3, k % 7)], "w " * int(random.integers(1, 60)), "clash") for k in range(4000)]
    rows += [(5000, "tiny", "three words\there", ""), (5001, "a", None, ""), (5002, "a", "", ""), (5003, "empty", " \n", ""), (5004, "b", "w " * 9000, ""), (5005, "c", "again", ""), (5005, "c", "again", "")]
    return spark.createDataFrame(rows, DOCS)


def limited_shares(sizes: list[int], weights: list[float], most: int = 3) -> list[float]:
    """Targets by sharing the excess again and again."""
    targets, free = [0.0] * len(sizes), set(range(len(sizes)))
    while free:
        left = sum(sizes) - sum(targets[k] for k in range(len(sizes)) if k not in free)
        share = {k: left * weights[k] / sum(weights[j] for j in free) for k in free}
        over = {k for k in free if share[k] > most * sizes[k]}
        targets = [most * sizes[k] if k in over else share.get(k, targets[k]) for k in range(len(sizes))]
        if not over:
            break
        free -= over
    return targets


def test_every_source_comes_near_its_target(docs):
    plan = mixing.plan_mix(docs, mixing.cycled_weights(docs, (5, 2, 1)))
    mix = mixing.deal_to_shards(plan, block_words=500, shard_blocks=20)
    words = mixing.mixed_words(plan, mix).toPandas()
    assert len(words) == docs.count() and (words.taken <= 3 * words["size"]).all()
    found = plan.select("doc_id", "key", "place").toPandas().merge(words.drop_duplicates(), on="doc_id").drop_duplicates(["key", "place"])
    sources = found.groupby("key").agg(size=("source_size", "first"), target=("target", "first"), taken=("taken", "sum"))
    assert list(sources.index) == ["0a", "0b", "0c", "0empty", "0tiny", "1"]
    want = limited_shares(list(sources["size"]), [5, 2, 1, 5, 2, 1])
    assert sources.target.to_numpy() == pytest.approx(np.array(want))
    assert (abs(sources.taken - sources.target) <= 0.01 * sources.target + 1).all()


def test_shards_share_all_draws_and_repeat(docs):
    plan = mixing.plan_mix(docs, mixing.cycled_weights(docs, (1,)))
    mix = mixing.deal_to_shards(plan, block_words=500, shard_blocks=20)
    rows = sorted(tuple(r) for r in mix.collect())
    assert len({r[3:] for r in rows}) == len(rows) == plan.selectExpr("sum(times)").first()[0]
    shards = np.unique([r[0] for r in rows], return_counts=True)
    assert len(shards[0]) > 5 and [r[1] for r in rows] == [k + 1 for n in shards[1] for k in range(n)]
    again = mixing.deal_to_shards(mixing.plan_mix(docs.repartition(5), mixing.cycled_weights(docs, (1,))), block_words=500, shard_blocks=20)
    assert sorted(tuple(r) for r in again.collect()) == rows


def test_quota_tree_is_exact_and_agrees_between_tasks():
    blocks = np.array([1000, 10, 0, 331])
    whole = {shard: (begins, sizes) for shard, begins, sizes in mixing.split_quotas(blocks, 13, 0, 12)}
    assert (sum(sizes for _, sizes in whole.values()) == blocks).all()
    assert {int(sizes.sum()) for _, sizes in whole.values()} <= {103, 104}
    place = np.zeros(4, int)
    for shard in range(13):
        assert (whole[shard][0] == place).all()
        place += whole[shard][1]
    for shard, begins, sizes in mixing.split_quotas(blocks, 13, 5, 8):
        assert (begins == whole[shard][0]).all() and (sizes == whole[shard][1]).all()


def test_no_documents(spark):
    docs = spark.createDataFrame([], DOCS)
    plan = mixing.plan_mix(docs, mixing.cycled_weights(docs, (1,)))
    assert mixing.mixed_words(plan, mixing.deal_to_shards(plan)).count() == 0
