"""Uploaded headerless point files: one row per text line ``x1,...,xd,group``.

``judge_point_lines`` validates every line and gives each bad line a reason
code; good lines carry typed ``features`` and an A/B ``grp``.

Rules:

* the line is trimmed of white space (Unicode white space, as a Python
  ``strip()`` sees it) at both ends and split at commas;
* every field but the last is a coordinate: ignoring white space around it,
  it must be a finite decimal number in ASCII (sign, digits, point,
  exponent);
* the last field is the group label and must be non-empty; exactly ``A`` is
  group A, anything else is group B;
* a file's dimension is the coordinate count of most of its otherwise good
  lines (the smaller count on ties); lines with another count are bad.

Reason codes, one per line, first rule broken wins: ``blank``,
``no_coordinates``, ``header``, ``bad_number``, ``empty_coordinate``,
``not_finite``, ``empty_label``, ``wrong_dim``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from equistat.functions.text import decimal_field_ok, non_finite_word, strip_unicode_ws
from equistat.session import job_dir

POINT_LINES_SCHEMA = StructType(
    [
        StructField("line_id", LongType()),
        StructField("file_name", StringType()),
        StructField("line_no", IntegerType()),
        StructField("line", StringType()),
    ]
)

# A field made of letters, digits and underscores that starts with a letter,
# as in a column-name header such as "lat,lon,group".
_WORD = r"\A[A-Za-z_][A-Za-z0-9_ ]*\z"


def read_point_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a table of uploaded lines with its explicit schema."""
    return spark.read.schema(POINT_LINES_SCHEMA).parquet(path)


def read_point_text(spark: SparkSession, path: str) -> DataFrame:
    """Read raw text files as point lines (``line_no`` is not known here).

    ``file_name`` is the file each line came from and ``line_id`` a unique id.
    """
    return spark.read.text(path).select(
        F.monotonically_increasing_id().alias("line_id"),
        F.col("_metadata.file_path").alias("file_name"),
        F.lit(None).cast("int").alias("line_no"),
        F.col("value").alias("line"),
    )


def _field_class(f) -> "F.Column":
    return (
        F.when(f == "", F.lit(2))
        .when(decimal_field_ok(f), F.lit(0))
        .when(non_finite_word(f), F.lit(1))
        .otherwise(F.lit(3))
    )


def judge_point_lines(lines: DataFrame) -> DataFrame:
    """Judge every line: ``line_id, file_name, line_no, line, features, grp,
    n_coords, reason`` (``reason`` null for good lines).

    Lines are parsed once and written to the session's shared folder.  A file's
    dimension then comes from counts alone, and only the coordinate counts that are
    wrong for their file, usually few, are joined with the lines.
    """
    path = job_dir(lines.sparkSession, "point_lines")

    def kept(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{path}/{name}")
        return lines.sparkSession.read.schema(table.schema).parquet(f"{path}/{name}")

    parsed = kept(_parsed(lines), "parsed")
    counts = parsed.where("reason is null").groupBy("file_name", "n_coords").count()
    usual = Window.partitionBy("file_name").orderBy(F.desc("count"), "n_coords")
    wrong = counts.withColumn("place", F.row_number().over(usual)).where("place > 1")
    # written, so that Spark knows its size when it plans the join
    wrong = kept(wrong.select("file_name", "n_coords", F.lit("wrong_dim").alias("wrong")), "wrong")
    judged = parsed.join(wrong, ["file_name", "n_coords"], "left").withColumn("reason", F.coalesce("reason", "wrong"))
    good = F.col("reason").isNull()
    return judged.select(
        "line_id", "file_name", "line_no", "line", F.when(good, F.col("features")).alias("features"),
        F.when(good, F.col("grp")).alias("grp"), "n_coords", "reason",
    )


def _parsed(lines: DataFrame) -> DataFrame:
    """Every line with its fields and the first rule it breaks on its own."""
    trimmed = strip_unicode_ws(F.col("line"))
    fields = F.split(trimmed, ",", -1)
    n_fields = F.size(fields)
    coords = F.transform(
        F.slice(fields, 1, F.greatest(n_fields - 1, F.lit(0))),
        strip_unicode_ws,
    )
    label = F.element_at(fields, -1)

    parsed = lines.select(
        "line_id",
        "file_name",
        "line_no",
        "line",
        trimmed.alias("_t"),
        (n_fields - 1).alias("n_coords"),
        coords.alias("_coords"),
        label.alias("_label"),
    )
    classes = F.transform(F.col("_coords"), _field_class)
    features = F.transform(F.col("_coords"), lambda c: c.try_cast("double"))
    parsed = parsed.select(
        "*",
        F.array_max(classes).alias("_worst"),
        F.forall(F.col("_coords"), lambda c: c.rlike(_WORD) & ~non_finite_word(c)).alias("_header"),
        features.alias("features"),
    )
    line_reason = (
        F.when(F.col("_t") == "", "blank")
        .when(F.col("n_coords") < 1, "no_coordinates")
        .when(F.col("_header"), "header")
        .when(F.col("_worst") == 3, "bad_number")
        .when(F.col("_worst") == 2, "empty_coordinate")
        .when(F.col("_worst") == 1, "not_finite")
        .when(~F.forall("features", lambda x: ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))), "not_finite")
        .when(F.col("_label") == "", "empty_label")
    )
    grp = F.when(F.col("_label") == "A", "A").otherwise("B")
    return parsed.select(
        "line_id", "file_name", "line_no", "line", "features", grp.alias("grp"), F.col("n_coords").cast("int").alias("n_coords"),
        line_reason.alias("reason"),
    )


def good_point_lines(judged: DataFrame) -> DataFrame:
    """``line_id, file_name, line_no, features, grp`` of the good lines."""
    return judged.where(F.col("reason").isNull()).select(
        "line_id", "file_name", "line_no", "features", "grp"
    )


def rejected_point_lines(judged: DataFrame) -> DataFrame:
    """The quarantine: ``line_id, file_name, line_no, line, reason``."""
    return judged.where(F.col("reason").isNotNull()).select(
        "line_id", "file_name", "line_no", "line", "reason"
    )


def point_file_report(judged: DataFrame) -> DataFrame:
    """Per file: lines read, good, bad, dimension, and A and B counts."""
    good = F.col("reason").isNull()
    return judged.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(good).alias("n_good"),
        F.count_if(~good).alias("n_bad"),
        F.max(F.when(good, F.col("n_coords"))).alias("dim"),
        F.count_if(good & (F.col("grp") == "A")).alias("n_a"),
        F.count_if(good & (F.col("grp") == "B")).alias("n_b"),
    )


def read_points(
    spark: SparkSession, path: str, min_partitions: int | None = None, on_error: str = "drop"
) -> DataFrame:
    """Load headerless ``x1,...,xd,group`` text files as labelled points.

    Every line is validated as :func:`judge_point_lines` describes (each
    file has its own dimension).  ``on_error="drop"`` leaves bad lines out
    (inspect them with :func:`rejected_point_lines`); ``on_error="fail"``
    raises if any line is bad.  The result has at least ``min_partitions``
    partitions.
    """
    if on_error not in ("drop", "fail"):
        raise ValueError("on_error must be 'drop' or 'fail'")
    judged = judge_point_lines(read_point_text(spark, path))
    if on_error == "fail":
        bad = judged.where(F.col("reason").isNotNull()).select("reason", "line").limit(1).collect()
        if bad:
            raise ValueError(f"bad point line ({bad[0]['reason']}): {bad[0]['line']!r}")
    points = good_point_lines(judged)
    if min_partitions and points.rdd.getNumPartitions() < min_partitions:
        points = points.repartition(int(min_partitions))
    return points
