"""The manifest against trees built in one list, with copies of documents that are damaged for the test."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from stagewise.llm.merkle_manifest import document_digest, prove_documents

DOCS = "doc_id long, source string, text string, root string"


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def digest(*values) -> str:
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def levels(nodes: list[str]) -> list[list[str]]:
    made = [nodes]
    while len(made[-1]) > 1:
        made.append([sha(*made[-1][k:k + 3]) for k in range(0, len(made[-1]), 3)])
    return made


def beside(made: list[list[str]], index: int) -> list[tuple[list[str], list[str]]]:
    found = []
    for nodes in made[:-1]:
        first = index - index % 3
        found.append((nodes[first:index], nodes[index + 1:first + 3]))
        index //= 3
    return found


def plain_manifest(rows: list[tuple], damaged: set[int]) -> list[tuple]:
    groups = {}
    for row in sorted(rows, key=lambda r: (r[0], digest(r[0], r[1], r[2]))):
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: levels([digest(*r[:3]) for r in groups[s]]) for s in names}
    top, out = levels([trees[s][-1][0] for s in names]), []
    for k, source in enumerate(names):
        for i, row in enumerate(groups[source]):
            path = beside(trees[source], i) + beside(top, k)
            node = digest(row[0], row[1], "damaged" if row[0] in damaged else row[2])
            for before, after in path:
                node = sha(*before, node, *after)
            proof = sha(*[s for before, after in path for s in before + after])
            out.append((row[0], digest(*row[:3]), trees[source][-1][0], top[-1][0], proof, node, node == top[-1][0]))
    return sorted(out)


def proved(spark, rows: list[tuple], damaged: set[int], **options) -> list[tuple]:
    docs = spark.createDataFrame([(*r, "clash") for r in rows], DOCS)
    text = F.when(F.col("doc_id").isin(*damaged), "damaged").otherwise(F.col("text"))
    docs = docs.withColumns({"leaf": document_digest(*map(F.col, ("doc_id", "source", "text"))),
                             "presented": document_digest(F.col("doc_id"), F.col("source"), text)})
    return sorted(tuple(r) for r in prove_documents(docs, **options).collect())


@pytest.mark.parametrize("block_levels", [1, 2, 7])
def test_proofs_equal_plain_trees(spark, block_levels):
    sources = [None, "", "b", "ä", "a,b"]
    rows = [(k, "big" if k % 3 == 0 else sources[k % 5], [None, "", "text\n", "日本" * 40][k % 4]) for k in range(-5, 160)]
    rows += [(900, "alone", "x" * 200_000), (901, "big", "twice"), (901, "big", "twice"), (901, "big", None)]
    damaged = {3, 7, 900}
    assert proved(spark, rows, damaged, levels=block_levels) == plain_manifest(rows, damaged)


def test_one_document_and_none(spark):
    assert proved(spark, [(1, None, None)], {5}) == plain_manifest([(1, None, None)], {5})
    assert proved(spark, [], {5}) == []
