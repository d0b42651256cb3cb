"""Jobs over uploaded point files and point text export.

Uploaded lines are validated once per job; good lines become typed points
and bad lines go to a quarantine with a reason code, both written as tables
in the session's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equistat.operators.assign import Problems, assign
from equistat.operators.fits import fit_each
from equistat.operators.lloyd import lloyd
from equistat.plans import tables
from equistat.plans.clustering import MAX_ITER, TOL, run_inputs
from equistat.session import job_dir
from equistat.sources.point_files import (
    good_point_lines,
    judge_point_lines,
    point_file_report as file_report,
    rejected_point_lines as quarantine,
)
from equistat.sources.text_points import write_points_text

# The run whose fitted centers new uploads are routed to.
ROUTING_RUN = 1


def _judged(spark: SparkSession, tables_dir: str) -> DataFrame:
    return judge_point_lines(tables.point_lines(spark, tables_dir))


def _load(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Validate every line once; write good points and the quarantine as
    tables and return both, read back from storage."""
    judged = _judged(spark, tables_dir)
    out = job_dir(spark, "load_point_files")
    good_point_lines(judged).write.parquet(f"{out}/points")
    quarantine(judged).write.parquet(f"{out}/rejected")
    return spark.read.parquet(f"{out}/points"), spark.read.parquet(f"{out}/rejected")


def load_point_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Good uploaded lines as typed points: ``line_id, file_name, line_no,
    features, grp``."""
    return _load(spark, tables_dir)[0]


def rejected_point_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarantine: every bad uploaded line with its origin and reason."""
    return _load(spark, tables_dir)[1]


def point_file_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: lines read, good and bad, dimension and group counts."""
    return file_report(_judged(spark, tables_dir))


def _two_d_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Good lines of the files of dimension 2; the other lines go to the quarantine."""
    return _load(spark, tables_dir)[0].where(F.size("features") == 2)


def score_uploads_against_fair_centers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route good lines of 2-d uploads to the fair centers of the routing run."""
    centers, points = run_inputs(spark, tables_dir)
    run = centers.where(F.col("run_id") == ROUTING_RUN)
    res = lloyd(points, run, ["run_id"], "dataset", method="fair", max_iter=MAX_ITER, tol=TOL)
    lines = _two_d_points(spark, tables_dir).withColumn("scope", F.lit("uploads"))
    fitted = res.centers.select("run_id", F.lit("uploads").alias("scope"), "cluster_id", "center")
    return assign(lines, Problems.from_frame(fitted, ["run_id"], "scope"), keep=["line_id"]).select(
        "line_id", "grp", "cluster_id", "sq_dist"
    )


def fair_vs_standard_per_upload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per 2-d upload: standard and fair k-means from the routing run's start
    centers, with the file's own group totals; Phi and Delta of each."""
    start = tables.start_centers(spark, tables_dir).where(F.col("run_id") == ROUTING_RUN)
    centers = [r["center"] for r in start.orderBy("cluster_id").collect()]
    fits = fit_each(_two_d_points(spark, tables_dir), centers, scope="file_name", max_iter=MAX_ITER, tol=TOL)
    return fits.select("file_name", "method", "n", "n_a", "n_b", "phi", "delta")


def export_points_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write valid points as ``x1,...,xd,G`` text, one folder per dataset,
    and return ``point_id, dataset, line``."""
    centers, points = run_inputs(spark, tables_dir)
    lines = write_points_text(points, job_dir(spark, "export_points_text"), by="dataset")
    return lines.select("point_id", "dataset", "line")


def upload_quality_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data quality of uploads per upload day and file kind.

    The day and kind come from upload paths shaped ``.../<day>/<kind>_...``
    (other paths fall under null).  Per day and kind: files, lines, good
    lines, lines per rejection reason, and the share of lines whose
    coordinate count differs from their file's dimension.
    """
    judged = _judged(spark, tables_dir)
    day = F.regexp_extract("file_name", r"/([0-9]{4}-[0-9]{2}-[0-9]{2})/", 1)
    kind = F.regexp_extract("file_name", r"/([A-Za-z0-9]+)_[^/]*$", 1)
    tagged = judged.select(
        F.when(day != "", day).alias("day"),
        F.when(kind != "", kind).alias("kind"),
        "file_name",
        "reason",
    )
    reasons = [
        "blank",
        "no_coordinates",
        "header",
        "bad_number",
        "empty_coordinate",
        "not_finite",
        "empty_label",
        "wrong_dim",
    ]
    return tagged.groupBy("day", "kind").agg(
        F.countDistinct("file_name").alias("n_files"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("reason").isNull()).alias("n_good"),
        *[F.count_if(F.col("reason") == r).alias(f"n_{r}") for r in reasons],
        (F.count_if(F.col("reason") == "wrong_dim") / F.count(F.lit(1))).alias("wrong_dim_share"),
    )
