"""Rows-only checks for the randomly seeded jobs and the generator experiment."""

from pyspark.sql import functions as F

from equistat.plans import clustering, seeded


def _valid_counts(spark, tables_dir):
    _, points = clustering.run_inputs(spark, tables_dir)
    return {r.dataset: r.n for r in points.groupBy("dataset").agg(F.count(F.lit(1)).alias("n")).collect()}


def test_seed_centers_are_inside_the_data(spark, sf001):
    centers, points = clustering.run_inputs(spark, sf001)
    k = seeded._k_by_dataset(centers)
    seeds = seeded.seed_centers(spark, sf001).collect()
    by_ds = {}
    for r in seeds:
        by_ds.setdefault(r.dataset, []).append(r)
    assert set(by_ds) <= set(k)
    bounds = {
        r.dataset: (r.lo, r.hi)
        for r in points.select("dataset", F.explode("features").alias("x"))
        .groupBy("dataset")
        .agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
        .collect()
    }
    for ds, rows in by_ds.items():
        assert 1 <= len(rows) <= k[ds]
        lo, hi = bounds[ds]
        for r in rows:
            assert all(lo - 1e-9 <= x <= hi + 1e-9 for x in r.center)


def test_seeded_standard_kmeans_covers_all_points(spark, sf001):
    counts = _valid_counts(spark, sf001)
    rows = seeded.standard_kmeans_seeded(spark, sf001).groupBy("dataset").agg(F.sum("n").alias("n")).collect()
    assert {r.dataset: r.n for r in rows} == {d: n for d, n in counts.items() if d in {r.dataset for r in rows}}


def test_generate_and_compare_uses_the_ring_size(spark, sf001):
    n = _valid_counts(spark, sf001)[seeded.GENERATOR_DATASET]
    rows = {r.method: r for r in seeded.generate_and_compare(spark, sf001).collect()}
    assert set(rows) == {"standard", "fair"}
    for r in rows.values():
        assert r.n == n and r.n_a + r.n_b == n
        assert r.n_a == (10 * n) // 11
        assert r.delta <= r.phi + 1e-12


def test_generated_fairness_by_k_rows(spark, sf001):
    n = _valid_counts(spark, sf001)[seeded.GENERATOR_DATASET]
    rows = seeded.generated_fairness_by_k(spark, sf001, k_values=(2, 3)).collect()
    assert sorted((r.k, r.method) for r in rows) == [(2, "fair"), (2, "standard"), (3, "fair"), (3, "standard")]
    for r in rows:
        assert r.n == n and r.n_a == (10 * n) // 11 and r.delta <= r.phi + 1e-12
