"""Merkle proofs, against trees built in plain Python."""

import hashlib

import pytest
from pyspark.sql import functions as F

from equistat.llm.merkle_manifest import folded, row_digest, with_proofs


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(digests, arity):
    while len(digests) > 1:
        digests = [sha(*digests[i : i + arity]) for i in range(0, len(digests), arity)]
    return digests[0]


@pytest.mark.parametrize("arity,max_pointers", [(8, 512), (2, 512), (2, 2)])
def test_every_proof_leads_to_the_root(spark, arity, max_pointers):
    sizes = {None: 9, "": 1, "a": 70, "é": 8, "z": 2}
    rows = [(i if i % 13 else None, g, f"text {i % 5}", "x") for g, n in sizes.items() for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string, root string").repartition(5)
    leaves = docs.withColumn("leaf", row_digest("doc_id", "lang", "text"))
    got = with_proofs(leaves, group=["lang"], order=["doc_id"], arity=arity, max_pointers=max_pointers)
    got = got.withColumn("folded", folded("leaf", "proof")).collect()
    assert len(got) == len(rows)
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    subroots = []
    for g in sorted(sizes, key=lambda g: (g is not None, (g or "").encode())):
        own = sorted(((i is not None, i or 0, sha(field(i), field(g), field(t))) for i, h, t, _ in rows if h == g))
        subroots.append(plain_tree([d for *_, d in own], arity))
        assert {r.subroot for r in got if r.lang == g} == {subroots[-1]}
    root = plain_tree(subroots, arity)
    assert all(r.root == r.folded == root for r in got)


def test_a_changed_row_no_longer_leads_to_the_root(spark):
    docs = spark.range(20).select("id", F.lit("Text").alias("text"))
    proven = with_proofs(docs.select("id", row_digest("id", "text").alias("leaf"), row_digest("id", F.lower("text")).alias("now")), order=["id"])
    assert proven.where(folded("leaf", "proof") != F.col("root")).count() == 0
    assert proven.where(folded("now", "proof") == F.col("root")).count() == 0


@pytest.mark.parametrize("n", [0, 1])
def test_none_and_one_row(spark, n):
    rows = with_proofs(spark.range(n).select("id", row_digest("id").alias("leaf"))).collect()
    assert [(r.subroot, r.root, r.proof) for r in rows] == [(sha("1:0"), sha("1:0"), [])][:n]
