"""Streaming jobs: stream equals batch, restarts, replays and the gate."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from equistat.operators import frequency as fq
from equistat.operators import sketch as sk
from equistat.sources.feed import parse_feed, read_feed_stream, read_item_lines_stream
from equistat.streaming import feed_stream as fs

SCHEMA = pa.schema(
    [
        ("seq", pa.int64()),
        ("port", pa.int32()),
        ("batch_no", pa.int64()),
        ("sent_at", pa.timestamp("us", tz="UTC")),
        ("value", pa.string()),
    ]
)
T0 = dt.datetime(2026, 11, 6, 6, 0, tzinfo=dt.timezone.utc)


def write_feed_file(folder, name, rows, mtime):
    """Write feed rows (port, batch_no, value) as one Parquet file."""
    table = pa.Table.from_pylist(
        [
            {"seq": i, "port": p, "batch_no": b, "sent_at": T0 + dt.timedelta(seconds=b), "value": v}
            for i, (p, b, v) in enumerate(rows)
        ],
        schema=SCHEMA,
    )
    path = os.path.join(folder, name)
    pq.write_table(table, path)
    os.utime(path, (mtime, mtime))


# made-up feed lines: two ports, good and bad values, repeats
PARTS = [
    [(1, 0, "5"), (1, 0, " 5"), (2, 0, "7"), (1, 1, "x"), (2, 1, "-3")],
    [(1, 2, "5"), (1, 2, "9"), (2, 2, "7"), (2, 3, "1.5"), (1, 3, "+9")],
    [(1, 4, "11"), (2, 4, "7"), (2, 5, "8"), (1, 5, "5"), (1, 5, "5")],
]


@pytest.fixture()
def feed_dir(tmp_path):
    src = tmp_path / "feed"
    src.mkdir()
    for i, rows in enumerate(PARTS[:2]):
        write_feed_file(str(src), f"part-{i}.parquet", rows, 1_000_000 + i)
    return src


def _batch(spark, rows):
    df = spark.createDataFrame(
        [(i, p, b, v) for i, (p, b, v) in enumerate(rows)], "seq long, port int, batch_no long, value string"
    )
    return parse_feed(df)


def test_running_jobs_equal_batch_after_restart(spark, feed_dir, tmp_path):
    out_counts = str(tmp_path / "counts")
    out_cells = str(tmp_path / "cells")
    out_parse = str(tmp_path / "parse")
    specs = spark.createDataFrame(
        [(1, 2, 4, 8191, 0, 1, 0, 1, 0, 1, 0), (1, 2, 4, 8191, 1, 2000, 0, 2000, 0, 1, 1)],
        "spec_id int, depth int, width int, prime long, row_id int, cm_a long, cm_b long, cs_a long, cs_b long, sign_a long, sign_b long",
    )

    def stream():
        return read_feed_stream(spark, str(feed_dir), max_files_per_trigger=1)

    def run_all():
        fs.running_counts(stream(), out_counts)
        fs.running_sketches(stream(), specs, out_cells)
        fs.parse_stream(stream(), out_parse)

    run_all()
    # a stop, then more input arrives and the jobs restart from their checkpoints
    write_feed_file(str(feed_dir), "part-2.parquet", PARTS[2], 1_000_010)
    run_all()

    rows = [r for part in PARTS for r in part]
    parsed = _batch(spark, rows)
    good = parsed.where("item is not null")
    want_counts = {(r.port, r.item): r.freq for r in fq.item_frequencies(good).collect()}
    got_counts = {(r.port, r.item): r.freq for r in fs.current_counts(spark, out_counts).collect()}
    assert got_counts == want_counts

    want_cells = {}
    for kind in ("cm", "cs"):
        for r in sk.build_sketch(good, specs, kind).collect():
            want_cells[(kind, r.port, r.spec_id, r.row_id, r.bucket)] = r.counter
    got_cells = {
        (r.kind, r.port, r.spec_id, r.row_id, r.bucket): r.counter for r in fs.current_sketches(spark, out_cells).collect()
    }
    assert got_cells == want_cells

    items = fs.read_epochs(spark, f"{out_parse}/items", "seq bigint, port int, batch_no bigint, item bigint")
    bad = fs.read_epochs(spark, f"{out_parse}/rejected", "seq bigint, port int, batch_no bigint, value string")
    assert items.count() + bad.count() == len(rows)
    assert sorted(r.item for r in items.collect()) == sorted(r.item for r in good.collect())


def _gate(spark, tmp_path, threshold, name):
    # three batches of four good items each, one port
    src = tmp_path / f"gate-src-{name}"
    src.mkdir()
    for b in range(3):
        write_feed_file(str(src), f"b{b}.parquet", [(1, b, str(v)) for v in (1, 2, 3, 4)], 2_000_000 + b)
    out = str(tmp_path / f"gate-{name}")
    fs.ingest_until_threshold(read_feed_stream(spark, str(src), max_files_per_trigger=1), threshold, out)
    return out


@pytest.mark.parametrize("threshold,accepted,last", [(6, 8, 1), (8, 8, 1), (9, 12, 2), (20, 12, 2)])
def test_threshold_gate_accepts_whole_batches(spark, tmp_path, threshold, accepted, last):
    out = _gate(spark, tmp_path, threshold, str(threshold))
    rows = fs.accepted_counts(spark, out, threshold).collect()
    assert sum(r.freq for r in rows) == accepted
    assert {r.last_batch for r in rows} == {last}


def test_threshold_gate_replay_changes_nothing(spark, tmp_path):
    out = _gate(spark, tmp_path, 6, "replay")
    before = sorted(tuple(r) for r in fs.accepted_counts(spark, out, 6).collect())
    commits = os.path.join(out, "_checkpoint", "commits")
    last = max(os.listdir(commits), key=lambda n: int(n) if n.isdigit() else -1)
    # forget that the last micro-batch completed, so it runs again
    os.remove(os.path.join(commits, last))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    fs.ingest_until_threshold(
        read_feed_stream(spark, str(tmp_path / "gate-src-replay"), max_files_per_trigger=1), 6, out
    )
    assert sorted(tuple(r) for r in fs.accepted_counts(spark, out, 6).collect()) == before


def test_per_batch_counts_sum_to_frequencies(spark, feed_dir, tmp_path):
    out = str(tmp_path / "pbc")
    fs.per_batch_counts(read_feed_stream(spark, str(feed_dir)), out)
    got = {(r.port, r.batch_no, r.item): r.freq for r in fs.stored_batch_counts(spark, out).collect()}
    want = {}
    for p, b, v in PARTS[0] + PARTS[1]:
        try:
            item = int(v.strip())
        except ValueError:
            continue
        if "." in v:
            continue
        want[(p, b, item)] = want.get((p, b, item), 0) + 1
    assert got == want


def test_live_gate_stops_when_every_feed_is_closed(spark, tmp_path):
    src = tmp_path / "live-src"
    src.mkdir()
    for b in range(3):
        write_feed_file(str(src), f"b{b}.parquet", [(1, b, str(v)) for v in (1, 2, 3, 4)], 3_000_000 + b)
    out = str(tmp_path / "live-gate")
    fs.ingest_until_threshold(
        read_feed_stream(spark, str(src), max_files_per_trigger=1), 6, out, ports=[1], live=True
    )
    rows = fs.accepted_counts(spark, out, 6).collect()
    assert sum(r.freq for r in rows) == 8
    assert [(r.port, r.total, r.closed) for r in fs.gate_of(spark, out, 6)] == [(1, 8, True)]


def _files(folder, parts):
    folder.mkdir()
    for i, rows in enumerate(parts):
        write_feed_file(str(folder), f"p{i}.parquet", rows, 4_000_000 + i)
    return str(folder)


def test_split_and_late_batches_count_in_order_and_later_files_stay_unread(spark, tmp_path):
    # made-up feed: batch 1 is split, batch 0 comes last; without a port's number as well
    lines = lambda port, batch, *items: [(port, batch, str(i)) for i in items]
    parts = [
        lines(1, 1, 5, 6) + lines(None, 0, 5, 5, 5),
        lines(1, 1, 7) + lines(1, 2, 8, 8) + lines(None, 1, 9),
        lines(1, 0, 5, 5) + lines(1, 3, 9),
        lines(1, 4, 9),
        lines(1, 5, 9),
    ]
    out = str(tmp_path / "gate")
    source = _files(tmp_path / "src", parts)
    fs.ingest_until_threshold(read_feed_stream(spark, source, max_files_per_trigger=1), 5, out)
    got = {(r.port, r.item): (r.freq, r.last_batch) for r in fs.accepted_counts(spark, out, 5).collect()}
    assert got == {(1, 5): (3, 1), (1, 6): (1, 1), (1, 7): (1, 1), (None, 5): (3, 1), (None, 9): (1, 1)}

    # the same input without the late batch: files after the threshold are not taken in
    out = str(tmp_path / "stopped")
    source = _files(tmp_path / "long", [lines(1, 2, 8, 8)] + [lines(1, i, 1, 2, 3) for i in range(3, 40)])
    fs.ingest_until_threshold(read_feed_stream(spark, source, max_files_per_trigger=1), 5, out, ports=[1])
    assert {r.last_batch for r in fs.accepted_counts(spark, out, 5).collect() if r.port == 1} == {3}
    assert len(os.listdir(os.path.join(out, "_checkpoint", "commits"))) < 2 * 38


@pytest.mark.parametrize("port", [7, None])
def test_live_lines_are_taken_in_until_the_threshold(spark, tmp_path, port):
    folder = tmp_path / "lines"
    folder.mkdir()
    for i, text in enumerate(["1\n2\nx\n", "2\n3\r\n", "4\n", "5\n"]):  # made-up lines
        (folder / f"{i}.txt").write_text(text)
        os.utime(folder / f"{i}.txt", (5_000_000 + i, 5_000_000 + i))
    feed = lambda: read_item_lines_stream(spark, "text", port, path=str(folder), maxFilesPerTrigger=1, lineSep="\n")
    for threshold, want in ((3, {1: 1, 2: 2, 3: 1}), (99, {1: 1, 2: 2, 3: 1, 4: 1, 5: 1})):
        out = str(tmp_path / f"live{threshold}")
        fs.take_live_feeds({port: feed()}, threshold, out, live=threshold == 3)
        rows = fs.live_counts(spark, [port], threshold, out).collect()
        assert {r.item: r.freq for r in rows} == want and {r.port for r in rows} == {port}
