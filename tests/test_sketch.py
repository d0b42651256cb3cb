"""Sketches, exact frequencies and top-K on small hand-worked inputs."""

import pytest

from equistat.operators import frequency as fq
from equistat.operators import sketch as sk
from equistat.sources.feed import parse_feed

SPEC_COLS = "spec_id int, depth int, width int, prime long, row_id int, cm_a long, cm_b long, cs_a long, cs_b long, sign_a long, sign_b long"


@pytest.fixture()
def tiny_spec(spark):
    # P = 8191, D = 2, W = 4; bucket coefficients (1, 0) and (2000, 0),
    # sign coefficients (1, 0) and (1, 1)
    return spark.createDataFrame(
        [(1, 2, 4, 8191, 0, 1, 0, 1, 0, 1, 0), (1, 2, 4, 8191, 1, 2000, 0, 2000, 0, 1, 1)], SPEC_COLS
    )


@pytest.fixture()
def tiny_items(spark):
    items = [1] * 5 + [2] * 3 + [5] * 3 + [-1] * 2 + [8192]
    return spark.createDataFrame([(7, i) for i in items], "port int, item long")


def _cells(df):
    return {(r.row_id, r.bucket): r.counter for r in df.collect()}


def test_count_min_cells(tiny_spec, tiny_items):
    cells = _cells(sk.build_sketch(tiny_items, tiny_spec, "cm"))
    rows = [[cells.get((r, b), 0) for b in range(4)] for r in range(2)]
    assert rows == [[0, 9, 5, 0], [9, 3, 0, 2]]


def test_count_sketch_cells(tiny_spec, tiny_items):
    cells = _cells(sk.build_sketch(tiny_items, tiny_spec, "cs"))
    rows = [[cells.get((r, b), 0) for b in range(4)] for r in range(2)]
    assert rows == [[0, -9, 5, 0], [3, 3, 0, 2]]


def test_weighted_build_equals_raw_build(tiny_spec, tiny_items):
    counts = fq.item_frequencies(tiny_items)
    for kind in ("cm", "cs"):
        raw = _cells(sk.build_sketch(tiny_items, tiny_spec, kind))
        weighted = _cells(sk.build_sketch(counts, tiny_spec, kind, weight="freq"))
        assert raw == weighted


def test_estimates_and_accuracy(spark, tiny_spec, tiny_items):
    keys = spark.createDataFrame([(7, i) for i in (1, 2, 5, -1, 8192, 4)], "port int, item long")
    cm = sk.estimate(keys, sk.build_sketch(tiny_items, tiny_spec, "cm"), tiny_spec, "cm")
    cs = sk.estimate(keys, sk.build_sketch(tiny_items, tiny_spec, "cs"), tiny_spec, "cs")
    assert {r.item: r.est_cm for r in cm.collect()} == {1: 9, 2: 5, 5: 3, -1: 2, 8192: 9, 4: 0}
    assert {r.item: r.est_cs for r in cs.collect()} == {1: 6.0, 2: 1.0, 5: 6.0, -1: 3.5, 8192: 6.0, 4: -1.5}

    counts = fq.item_frequencies(tiny_items)
    hitters = fq.heavy_hitters(counts, 2)
    assert sorted(r.item for r in hitters.collect()) == [1, 2, 5]
    acc = sk.sketch_accuracy(hitters, cm, cs).collect()[0]
    assert acc.n_hitters == 3
    assert acc.avg_err_cm == pytest.approx(22 / 45)
    assert acc.avg_err_cs == pytest.approx(28 / 45)
    listing = fq.top_k_listing(counts, 2).orderBy("rank").collect()
    assert [(r.rank, r.item, r.freq) for r in listing] == [(1, 1, 5), (2, 2, 3)]


def test_sketch_hash_has_no_overflow(spark):
    spec = spark.createDataFrame([(1, 1, 64, 2147483647, 0, 2147483646, 5, 2147483646, 5, 3, 1)], SPEC_COLS)
    extremes = [9223372036854775807, -9223372036854775808, 0, -1]
    items = spark.createDataFrame([(1, i) for i in extremes], "port int, item long")
    got = {r.item: r.bucket for r in sk.hash_items(items, sk.spec_rows(spec), "cm", ["port", "item"]).collect()}
    p = 2147483647
    for i in extremes:
        assert got[i] == ((2147483646 * i + 5) % p) % 64


def test_heavy_hitters_keep_ties_and_small_groups(spark):
    counts = spark.createDataFrame(
        [(1, 10, 5), (1, 11, 4), (1, 12, 4), (1, 13, 1), (2, 20, 1)], "port int, item long, freq long"
    )
    got = sorted((r.port, r.item) for r in fq.heavy_hitters(counts, 2).collect())
    assert got == [(1, 10), (1, 11), (1, 12), (2, 20)]


def test_heavy_hitters_keep_the_group_without_a_port(spark):
    counts = spark.createDataFrame([(None, 1, 9), (None, 2, 9), (None, 3, 1), (7, 1, 2)], "port int, item long, freq long")
    got = {(r.port, r.item) for r in fq.heavy_hitters(counts, 1).collect()}
    assert got == {(None, 1), (None, 2), (7, 1)}


def test_parse_feed_rule(spark):
    # made-up raw feed values covering the good and bad spellings
    values = {
        " 42\r": 42,
        "\t+7": 7,
        "0005": 5,
        "-0": 0,
        "9223372036854775807": 9223372036854775807,
        "-9223372036854775808": -9223372036854775808,
        "9223372036854775808": None,
        "1.5": None,
        "": None,
        "0x10": None,
        "1_000": None,
        "١٢": None,
        "12a": None,
        "+": None,
        "5\x00": None,
        "\x0b5": None,
        "1 2": None,
    }
    df = spark.createDataFrame([(v,) for v in values], "value string")
    got = {r.value: r.item for r in parse_feed(df).collect()}
    assert got == values


def test_stream_totals_counts_bad_rows(spark):
    df = spark.createDataFrame([(1, "5"), (1, "x"), (1, "5"), (2, "bad")], "port int, value string")
    got = {r.port: (r.n_rows, r.n_items, r.n_distinct) for r in fq.stream_totals(parse_feed(df)).collect()}
    assert got == {1: (3, 2, 1), 2: (1, 0, 0)}


def test_feed_batch_report_running_total(spark):
    df = spark.createDataFrame(
        [(1, 0, "5"), (1, 0, "x"), (1, 2, "5"), (1, 2, "6"), (1, 1, "z")], "port int, batch_no long, value string"
    )
    got = {
        r.batch_no: (r.n_rows, r.n_items, r.n_bad, r.n_distinct, r.total_items)
        for r in fq.feed_batch_report(parse_feed(df)).collect()
    }
    assert got == {0: (2, 1, 1, 1, 1), 1: (1, 0, 1, 0, 1), 2: (2, 2, 0, 2, 3)}


@pytest.mark.parametrize("held", [50, 1 << 19])
def test_partial_sketches_hash_repeated_items_once(spark, tiny_spec, monkeypatch, held):
    monkeypatch.setattr(sk, "HELD_ITEMS", held)
    # made-up lines: a few items come again and again, others once; one feed has no port
    lines = [(7, i % 10) for i in range(5000)] + [(8, 3**30 * (i - 150)) for i in range(300)] + [(None, -5), (None, -5)]
    items = spark.createDataFrame(lines, "port int, item long").coalesce(1)
    parts = sk.partial_sketches(items, sk.spec_rows(tiny_spec)).collect()
    if held > len(lines):
        assert len(parts) <= 3 * 2 * 2 * 4  # ports, kinds, hash rows, buckets
    got = {}
    for r in parts:
        cell = (r.kind, r.port, r.spec_id, r.row_id, r.bucket)
        got[cell] = got.get(cell, 0) + r.counter
    want = {
        (kind, r.port, r.spec_id, r.row_id, r.bucket): r.counter
        for kind in sk.KINDS for r in sk.build_sketch(items, tiny_spec, kind).collect()
    }
    assert {cell: n for cell, n in got.items() if n} == want


def test_merge_sketches_adds_cells(spark):
    cells = spark.createDataFrame(
        [(1, 1, 0, 3, 2), (2, 1, 0, 3, -2), (1, 1, 0, 4, 1)], "port int, spec_id int, row_id int, bucket int, counter long"
    )
    got = {(r.bucket): r.counter for r in sk.merge_sketches(cells).collect()}
    assert got == {4: 1}


def test_counts_follow_a_replaced_feed(spark, tmp_path):
    """No job keeps rows of a table that has changed since."""
    from equistat.plans import feeds

    def replace(values):
        rows = [(i, 8886, 0, v) for i, v in enumerate(values)]
        df = spark.createDataFrame(rows, "seq long, port int, batch_no long, value string")
        df.selectExpr("seq", "port", "batch_no", "timestamp'2026-11-06' sent_at", "value").write.mode("overwrite").parquet(
            str(tmp_path / "item_feed.parquet")
        )

    specs = [(3, 2, 16, 8191, r, 3 + r, 1, 5 + r, 2, 7 + r, 3) for r in range(2)]
    names = "spec_id int, depth int, width int, prime long, row_id int, cm_a long, cm_b long, cs_a long, cs_b long, sign_a long, sign_b long"
    spark.createDataFrame(specs, names).write.parquet(str(tmp_path / "sketch_specs.parquet"))
    replace(["1", "1", "2"])
    assert [(r.item, r.freq) for r in feeds.top_k_listing(spark, str(tmp_path)).orderBy("rank").collect()] == [(1, 2), (2, 1)]
    replace(["1", "5", "5", "5"])
    assert {(r.item, r.freq) for r in feeds.item_frequencies(spark, str(tmp_path)).collect()} == {(1, 1), (5, 3)}
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()
