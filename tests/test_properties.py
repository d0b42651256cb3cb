"""Properties that hold on the sf0.01 tables whatever the exact numbers."""

import math

import pytest
from pyspark.sql import functions as F

from equistat.operators.lloyd import lloyd
from equistat.plans import clustering, feeds


def test_delta_at_most_phi_and_sizes_add_up(spark, sf001):
    for r in clustering.fairness_audit_all_runs(spark, sf001).collect():
        assert r.n == r.n_a + r.n_b
        if r.n:
            assert r.delta <= r.phi + 1e-12
            assert r.delta == pytest.approx((r.n_a * r.cost_a + r.n_b * r.cost_b) / r.n, rel=1e-9)


def test_composition_sums_to_group_totals(spark, sf001):
    comp = clustering.cluster_composition(spark, sf001).groupBy("run_id").agg(
        F.sum("n_a").alias("a"), F.sum("n_b").alias("b")
    )
    audit = {r.run_id: (r.n_a, r.n_b) for r in clustering.fairness_audit_all_runs(spark, sf001).collect()}
    for r in comp.collect():
        assert (r.a, r.b) == audit[r.run_id]


def test_count_min_rows_sum_to_items_and_never_underestimate(spark, sf001):
    totals = {r.port: r.n_items for r in feeds.stream_totals(spark, sf001).collect()}
    rows = feeds.count_min_sketch(spark, sf001).groupBy("port", "spec_id", "row_id").agg(F.sum("counter").alias("s"))
    for r in rows.collect():
        assert r.s == totals[r.port]
    est = feeds.count_min_estimates(spark, sf001).join(feeds.item_frequencies(spark, sf001), ["port", "item"])
    assert est.where(F.col("est_cm") < F.col("freq")).count() == 0


def test_fair_centers_lie_between_group_means(spark, sf001):
    moments = {
        (r.run_id, r.cluster_id, r.grp): r.mean for r in clustering.cluster_moments(spark, sf001).collect()
    }
    for r in clustering.fair_center_update(spark, sf001).where("mixed").collect():
        a = moments[(r.run_id, r.cluster_id, "A")]
        b = moments[(r.run_id, r.cluster_id, "B")]
        ab = math.dist(a, b)
        assert math.dist(a, r.center) + math.dist(r.center, b) == pytest.approx(ab, rel=1e-9)


def test_fair_kmeans_does_not_depend_on_partitioning(spark, sf001):
    centers, points = clustering.run_inputs(spark, sf001)
    one = lloyd(points.coalesce(1), centers, ["run_id"], "dataset", method="fair")
    many = lloyd(points.repartition(13), centers, ["run_id"], "dataset", method="fair")
    a = {(r.run_id, r.cluster_id): (r.center, r.iterations) for r in one.centers.collect()}
    b = {(r.run_id, r.cluster_id): (r.center, r.iterations) for r in many.centers.collect()}
    assert a.keys() == b.keys()
    for k in a:
        assert a[k][1] == b[k][1]
        assert a[k][0] == pytest.approx(b[k][0], rel=1e-9, abs=1e-12)


def test_trace_shifts_follow_the_stopping_rule(spark, sf001):
    centers, points = clustering.run_inputs(spark, sf001)
    res = lloyd(points, centers, ["run_id"], "dataset", method="fair", max_iter=20, tol=1e-4)
    trace = {}
    for r in res.trace.collect():
        trace.setdefault(r.run_id, []).append(r)
    final = {r.run_id: r for r in res.costs.collect()}
    iters = {r.run_id: r.iterations for r in res.centers.collect()}
    for run, rows in trace.items():
        rows.sort(key=lambda r: r.iteration)
        assert [r.iteration for r in rows] == list(range(1, iters[run] + 1))
        for r in rows[:-1]:
            assert r.shift >= 1e-4
        last = rows[-1]
        assert last.shift < 1e-4 or last.iteration == 20
        assert last.phi == pytest.approx(final[run].phi, rel=1e-12)
        assert last.delta == pytest.approx(final[run].delta, rel=1e-12)
