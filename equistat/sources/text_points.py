"""Write labelled points as headerless text, the format the loaders read."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def format_point_line(features: Column, grp: Column) -> Column:
    """``x1,...,xd,G`` with four decimals per coordinate.

    ``format_number`` with a plain pattern rounds the exact stored value to
    nearest (exact ties to even), keeps a '-' on negatives that round to zero
    and never groups digits or uses an exponent.
    """
    coords = F.transform(features, lambda x: F.call_function("format_number", x, F.lit("0.0000")))
    return F.concat_ws(",", F.array_append(coords, grp))


def write_points_text(points: DataFrame, path: str, by: str | None = "dataset") -> DataFrame:
    """Write ``features, grp`` rows as text lines, one folder per ``by`` value.

    ``path`` must not exist yet.  Returns the lines (``point_id``, ``by``
    and ``line`` where present).
    """
    keep = [c for c in ("point_id", by) if c and c in points.columns]
    lines = points.select(*keep, format_point_line(F.col("features"), F.col("grp")).alias("line"))
    writer = lines.select(*([by] if by else []), "line").write
    if by:
        writer = writer.partitionBy(by)
    writer.text(path)
    return lines
