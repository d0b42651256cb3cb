"""Assignment, fair update and Lloyd iterations on hand-worked inputs and
against a plain single-machine implementation."""

import math
import random

import pytest

from equistat.operators.assign import Problems, cluster_stats
from equistat.operators.fair_update import update, update_problem
from equistat.operators.fits import fit_each
from equistat.operators.lloyd import lloyd

PTS = "scope string, features array<double>, grp string"
CTR = "run_id int, scope string, cluster_id int, center array<double>"


def _points(spark, a, b, scope="s"):
    rows = [(scope, [float(x) for x in p], "A") for p in a] + [(scope, [float(x) for x in p], "B") for p in b]
    return spark.createDataFrame(rows, PTS)


def _centers(spark, centers, run_id=1, scope="s"):
    return spark.createDataFrame(
        [(run_id, scope, i, [float(x) for x in c]) for i, c in enumerate(centers)], CTR
    )


def _phi(points_a, points_b, centers):
    def cost(ps):
        if not ps:
            return 0.0
        return sum(min(sum((x - y) ** 2 for x, y in zip(p, c)) for c in centers) for p in ps) / len(ps)

    return max(cost(points_a), cost(points_b))


FAIR_CASES = [
    ("symmetric", [(0, 0), (0, 2)], [(4, 0), (4, 2)], (2, 1), 5),
    ("imbalanced", [(0, 0)] * 3, [(4, 0)], (2, 0), 4),
    ("two steps", [(2, 2), (-2, -2)], [(4, 0)], (1, 0), 9),
    ("ten steps", [(0, 10), (0, -10)], [(1, 0)], (1 / 1024, 0), 100 + 2**-20),
    ("equal means", [(-1, 0), (1, 0)], [(0, 0)], (0, 0), 1),
    ("one group", [(0, 0), (2, 0)], [], (1, 0), 1),
]


@pytest.mark.parametrize("name,a,b,center,phi", FAIR_CASES, ids=[c[0] for c in FAIR_CASES])
def test_fair_update_one_cluster(spark, name, a, b, center, phi):
    pts = _points(spark, a, b)
    problems = Problems.from_frame(_centers(spark, [(0, 0)]), ["run_id"], "scope")
    stats = cluster_stats(pts, problems)
    for coupling in ("cluster", "global"):
        row = update(stats, problems.flat, ["run_id"], "scope", "fair", coupling).collect()[0]
        assert row.new_center == pytest.approx(list(center), abs=1e-12)
        assert _phi(a, b, [row.new_center]) == pytest.approx(phi, rel=1e-12)


def test_driver_update_matches_sql_update(spark, sf001):
    from equistat.plans import clustering

    centers, stats = clustering._start_stats(spark, sf001)
    stat_rows = stats.collect()
    center_rows = centers.collect()
    for coupling in ("cluster", "global"):
        sql = {
            (r.run_id, r.cluster_id): (r.new_center, r.moved, r.mixed)
            for r in update(stats, centers, ["run_id"], "dataset", "fair", coupling).collect()
        }
        for run in sorted({r.run_id for r in center_rows}):
            clusters = []
            for c in sorted((c for c in center_rows if c.run_id == run), key=lambda c: c.cluster_id):
                d = {"cluster_id": c.cluster_id, "center": list(c.center)}
                for s in stat_rows:
                    if s.run_id == run and s.cluster_id == c.cluster_id:
                        g = "a" if s.grp == "A" else "b"
                        d.update({f"n_{g}": s.n, f"ss_{g}": s.sum_sq, f"sums_{g}": list(s.sums)})
                clusters.append(d)
            for c, (new, moved, mixed) in zip(clusters, update_problem(clusters, "fair", coupling)):
                want = sql[(run, c["cluster_id"])]
                assert new == pytest.approx(want[0], rel=1e-12, abs=1e-12)
                assert moved == pytest.approx(want[1], rel=1e-9, abs=1e-12)
                assert mixed == want[2]


def test_tie_goes_to_lowest_cluster_and_empty_cluster_is_kept(spark):
    pts = _points(spark, [(1, 0)], [])
    res = lloyd(pts, _centers(spark, [(0, 0), (2, 0)]), ["run_id"], "scope", method="fair", max_iter=1)
    stats = {(r.cluster_id, r.grp): r.n for r in res.stats.collect()}
    assert stats == {(0, "A"): 1}
    centers = {r.cluster_id: r.center for r in res.centers.collect()}
    assert centers[1] == [2.0, 0.0]


def test_stopping_rule_mixed_against_all(spark):
    pts = _points(spark, [(0,), (1,), (2,), (10,)], [])
    start = _centers(spark, [(0,), (1,)])
    mixed = lloyd(pts, start, ["run_id"], "scope", method="fair", shift="mixed")
    got = sorted(r.center[0] for r in mixed.centers.collect())
    assert got == pytest.approx([0.0, 13 / 3])
    assert {r.iterations for r in mixed.centers.collect()} == {1}
    every = lloyd(pts, start, ["run_id"], "scope", method="fair", shift="all")
    assert sorted(r.center[0] for r in every.centers.collect()) == pytest.approx([1.0, 10.0])


def _plain_lloyd(points, centers, method, max_iter=20, tol=1e-4):
    """Plain single-machine Lloyd (standard or fair, cluster coupling)."""
    na = sum(1 for _, g in points if g == "A")
    nb = len(points) - na
    centers = [list(c) for c in centers]
    for it in range(1, max_iter + 1):
        groups = [([], []) for _ in centers]
        for p, g in points:
            d = [sum((x - y) * (x - y) for x, y in zip(p, c)) for c in centers]
            k = d.index(min(d))
            groups[k][0 if g == "A" else 1].append(p)
        new, moves, mixed_moves = [], [], []
        for c, (ga, gb) in zip(centers, groups):
            ma = [sum(v) / len(ga) for v in zip(*ga)] if ga else None
            mb = [sum(v) / len(gb) for v in zip(*gb)] if gb else None
            if method == "standard":
                allp = ga + gb
                n = [sum(v) / len(allp) for v in zip(*allp)] if allp else c
            elif ma and mb:
                l = math.sqrt(sum((x - y) ** 2 for x, y in zip(ma, mb)))
                if l > 0:
                    sa = sum(sum((x - y) ** 2 for x, y in zip(p, ma)) for p in ga)
                    sb = sum(sum((x - y) ** 2 for x, y in zip(p, mb)) for p in gb)
                    a, b, fa, fb = len(ga) / na, len(gb) / nb, sa / na, sb / nb
                    g = 0.5
                    for t in range(1, 11):
                        den = g * a + (1 - g) * b
                        x = 0.0 if den == 0 else (1 - g) * b * l / den
                        f1, f2 = fa + a * x * x, fb + b * (l - x) ** 2
                        if abs(f1 - f2) < 1e-8:
                            break
                        g = g + 2 ** -(t + 1) if f1 > f2 else g - 2 ** -(t + 1)
                    n = [u + (x / l) * (v - u) for u, v in zip(ma, mb)]
                    mixed_moves.append(math.dist(n, c))
                else:
                    n = ma
            else:
                n = ma or mb or c
            new.append(n)
            moves.append(math.dist(n, c))
        centers = new
        if method == "standard" and max(moves) <= tol:
            return centers, it
        if method == "fair" and sum(mixed_moves) < tol:
            return centers, it
    return centers, max_iter


@pytest.mark.parametrize("method", ["standard", "fair"])
def test_lloyd_matches_plain_implementation(spark, method):
    rnd = random.Random(7)
    points = []
    for cx, cy in [(0, 0), (5, 5), (0, 6)]:
        for _ in range(40):
            g = "A" if rnd.random() < 0.75 else "B"
            s = 0.8 if g == "A" else 2.0
            points.append(((cx + rnd.gauss(0, s), cy + rnd.gauss(0, s)), g))
    start = [points[0][0], points[1][0], points[2][0]]
    want, want_it = _plain_lloyd(points, start, method)
    pts = spark.createDataFrame([("s", list(p), g) for p, g in points], PTS)
    res = lloyd(pts, _centers(spark, start), ["run_id"], "scope", method=method)
    got = sorted(res.centers.collect(), key=lambda r: r.cluster_id)
    for r, w in zip(got, want):
        assert r.center == pytest.approx(w, rel=1e-9, abs=1e-9)
        assert r.iterations == want_it


@pytest.mark.parametrize("files", [0, 13_000])
def test_every_file_gets_its_own_fits(spark, files):
    """Many small files beside one that holds most points."""
    rnd = random.Random(9)
    start = [(0.0, 0.0), (1.0, 1.0), (1.0, 1.0)]
    point = lambda s: ([rnd.gauss(0, s), rnd.gauss(1, s)], rnd.choice("AAB"))
    points = {f"f{i}": [point(1) for _ in range(rnd.randint(1, 5))] for i in range(files)}
    if files:
        points["f7"] = [point(2) for _ in range(40_000)]
    rows = [(f, *p) for f, own in points.items() for p in own]
    rnd.shuffle(rows)
    got = fit_each(spark.createDataFrame(rows, "file string, features array<double>, grp string"), start, scope="file").collect()
    assert len(got) == 2 * files
    for r in got:
        own = points[r.file]
        assert r.n == len(own) and r.n_a == sum(g == "A" for _, g in own)
        if len(own) < 10 and int(r.file[1:]) % 10 == 0:
            centers, iterations = _plain_lloyd(own, start, r.method)
            assert r.iterations == iterations
            for have, want in zip(r.centers, centers, strict=True):
                assert have == pytest.approx(want, rel=1e-9, abs=1e-9)
            assert r.phi == pytest.approx(_phi([p for p, g in own if g == "A"], [p for p, g in own if g == "B"], centers))


def test_problems_are_independent(spark):
    # two runs on the same points with different starts give the same
    # result as each run alone
    a = [(0, 0), (1, 0), (9, 9), (10, 9)]
    pts = _points(spark, a, [(0, 1), (9, 10)])
    both = spark.createDataFrame(
        [(1, "s", 0, [0.0, 0.0]), (1, "s", 1, [10.0, 10.0]), (2, "s", 0, [5.0, 5.0])], CTR
    )
    res = lloyd(pts, both, ["run_id"], "scope", method="fair")
    alone = lloyd(pts, both.where("run_id = 2"), ["run_id"], "scope", method="fair")
    got = {r.cluster_id: r.center for r in res.centers.where("run_id = 2").collect()}
    assert got == {r.cluster_id: r.center for r in alone.centers.collect()}


def test_no_centers_gives_empty_results(spark):
    pts = _points(spark, [(1, 2)], [])
    empty = spark.createDataFrame([], CTR)
    res = lloyd(pts, empty, ["run_id"], "scope")
    assert res.centers.count() == 0 and res.stats.count() == 0 and res.trace.count() == 0
    problems = Problems.from_frame(empty, ["run_id"], "scope")
    assert cluster_stats(pts, problems).count() == 0
