"""Jobs over the sf0.01 tables against the expected-result SQL stated beside them."""

import os

import pytest

from equistat.plans import clustering, feeds, streams, uploads
from equistat.plans import clustering_sql as csql
from equistat.plans import feeds_sql as fsql
from equistat.plans import streams_sql as ssql
from equistat.plans import uploads_sql as usql
from tests.compare import assert_same, duck

CASES = {
    "group_totals": (clustering.group_totals, csql.GROUP_TOTALS_SQL, ["dataset"]),
    "assign_clusters": (clustering.assign_clusters, csql.ASSIGN_CLUSTERS_SQL, ["run_id", "point_id"]),
    "standard_objective": (clustering.standard_objective, csql.STANDARD_OBJECTIVE_SQL, ["run_id"]),
    "group_costs": (clustering.group_costs, csql.GROUP_COSTS_SQL, ["run_id", "grp"]),
    "fair_objective": (clustering.fair_objective, csql.FAIR_OBJECTIVE_SQL, ["run_id"]),
    "cluster_composition": (clustering.cluster_composition, csql.CLUSTER_COMPOSITION_SQL, ["run_id", "cluster_id"]),
    "cluster_moments": (clustering.cluster_moments, csql.CLUSTER_MOMENTS_SQL, ["run_id", "cluster_id", "grp"]),
    "cluster_cost_breakdown": (
        clustering.cluster_cost_breakdown,
        csql.CLUSTER_COST_BREAKDOWN_SQL,
        ["run_id", "cluster_id", "grp"],
    ),
    "cluster_representation": (
        clustering.cluster_representation,
        csql.CLUSTER_REPRESENTATION_SQL,
        ["run_id", "cluster_id"],
    ),
    "fairness_audit_all_runs": (clustering.fairness_audit_all_runs, csql.FAIRNESS_AUDIT_ALL_RUNS_SQL, ["run_id"]),
    "fair_center_update": (clustering.fair_center_update, csql.FAIR_CENTER_UPDATE_SQL, ["run_id", "cluster_id"]),
    "fair_center_update_global": (
        clustering.fair_center_update_global,
        csql.FAIR_CENTER_UPDATE_GLOBAL_SQL,
        ["run_id", "cluster_id"],
    ),
    "load_point_files": (uploads.load_point_files, usql.LOAD_POINT_FILES_SQL, ["line_id"]),
    "rejected_point_lines": (uploads.rejected_point_lines, usql.REJECTED_POINT_LINES_SQL, ["line_id"]),
    "point_file_report": (uploads.point_file_report, usql.POINT_FILE_REPORT_SQL, ["file_name"]),
    "export_points_text": (uploads.export_points_text, usql.EXPORT_POINTS_TEXT_SQL, ["point_id"]),
    "item_frequencies": (feeds.item_frequencies, fsql.ITEM_FREQUENCIES_SQL, ["port", "item"]),
    "stream_totals": (feeds.stream_totals, fsql.STREAM_TOTALS_SQL, ["port"]),
    "heavy_hitters": (feeds.heavy_hitters, fsql.HEAVY_HITTERS_SQL, ["port", "item"]),
    "top_k_listing": (feeds.top_k_listing, fsql.TOP_K_LISTING_SQL, ["port", "rank"]),
    "count_min_sketch": (feeds.count_min_sketch, fsql.COUNT_MIN_SKETCH_SQL, ["port", "spec_id", "row_id", "bucket"]),
    "count_min_estimates": (feeds.count_min_estimates, fsql.COUNT_MIN_ESTIMATES_SQL, ["port", "spec_id", "item"]),
    "count_sketch": (feeds.count_sketch, fsql.COUNT_SKETCH_SQL, ["port", "spec_id", "row_id", "bucket"]),
    "count_sketch_estimates": (
        feeds.count_sketch_estimates,
        fsql.COUNT_SKETCH_ESTIMATES_SQL,
        ["port", "spec_id", "item"],
    ),
    "sketch_accuracy": (feeds.sketch_accuracy, fsql.SKETCH_ACCURACY_SQL, ["port", "spec_id"]),
    "sketch_memory_vs_error": (feeds.sketch_memory_vs_error, fsql.SKETCH_MEMORY_VS_ERROR_SQL, ["spec_id"]),
    "sketch_error_by_item": (feeds.sketch_error_by_item, fsql.SKETCH_ERROR_BY_ITEM_SQL, ["port", "spec_id", "item"]),
    "merge_port_sketches": (feeds.merge_port_sketches, fsql.MERGE_PORT_SKETCHES_SQL, ["spec_id", "row_id", "bucket"]),
    "heavy_hitters_all_ports": (feeds.heavy_hitters_all_ports, fsql.HEAVY_HITTERS_ALL_PORTS_SQL, ["item"]),
    "sketch_heavy_hitters_cm": (
        feeds.sketch_heavy_hitters_cm,
        fsql.SKETCH_HEAVY_HITTERS_CM_SQL,
        ["port", "spec_id", "item"],
    ),
    "sketch_heavy_hitters_cs": (
        feeds.sketch_heavy_hitters_cs,
        fsql.SKETCH_HEAVY_HITTERS_CS_SQL,
        ["port", "spec_id", "item"],
    ),
    "sketch_hitter_recall": (feeds.sketch_hitter_recall, fsql.SKETCH_HITTER_RECALL_SQL, ["port", "spec_id"]),
    "feed_batch_report": (feeds.feed_batch_report, fsql.FEED_BATCH_REPORT_SQL, ["port", "batch_no"]),
    "feed_late_lines": (feeds.feed_late_lines, fsql.FEED_LATE_LINES_SQL, ["port", "batch_no"]),
    "hourly_item_changes": (streams.hourly_item_changes, ssql.HOURLY_ITEM_CHANGES_SQL, ["port", "hour", "rank"]),
    "running_counts": (streams.running_counts, fsql.ITEM_FREQUENCIES_SQL, ["port", "item"]),
    "running_sketches": (
        streams.running_sketches,
        ssql.RUNNING_SKETCHES_SQL,
        ["kind", "port", "spec_id", "row_id", "bucket"],
    ),
    "per_batch_counts": (streams.per_batch_counts, fsql.PER_BATCH_COUNTS_SQL, ["port", "batch_no", "item"]),
    "ingest_until_threshold": (streams.ingest_until_threshold, ssql.INGEST_UNTIL_THRESHOLD_SQL, ["port", "item"]),
    "stream_frequency_report": (streams.stream_frequency_report, ssql.STREAM_FREQUENCY_REPORT_SQL, ["port"]),
    "stream_top_k_listing": (streams.stream_top_k_listing, ssql.STREAM_TOP_K_LISTING_SQL, ["port", "rank"]),
}

MULTISET = {
    "parse_item_feed": (streams.parse_item_feed, fsql.PARSE_ITEM_FEED_SQL),
    "rejected_feed_values": (streams.rejected_feed_values, fsql.REJECTED_FEED_VALUES_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, sf001, name):
    job, sql, key = CASES[name]
    assert_same(job(spark, sf001), sql, sf001, key, tol=1e-7)


@pytest.mark.parametrize("name", sorted(MULTISET))
def test_job_rows_match_sql(spark, sf001, name):
    job, sql = MULTISET[name]
    got = sorted(map(tuple, job(spark, sf001).toPandas().astype(str).values.tolist()))
    want = sorted(map(tuple, duck(sql, sf001).astype(str).values.tolist()))
    assert got == want


@pytest.mark.parametrize(
    "name", ["item_frequencies", "stream_totals", "group_totals", "load_point_files", "rejected_point_lines", "feed_late_lines", "hourly_item_changes"]
)
def test_odd_tables(spark, odd, name):
    job, sql, key = CASES[name]
    assert_same(job(spark, odd), sql, odd, key, tol=1e-7)


def test_data_root_is_given():
    assert os.path.isdir(os.environ["TEST_DATA_DIR"])
