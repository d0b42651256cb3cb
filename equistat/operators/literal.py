"""Small driver-held tables as JVM-local relations.

Centers and per-cluster statistics are parameter-sized.  Writing them as a
``VALUES`` clause gives Spark a local relation that needs no Python worker to
read and is broadcast for free, unlike a DataFrame made from a Python list.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructType,
)


def _lit(v, t: DataType) -> str:
    if v is None:
        return f"CAST(NULL AS {t.simpleString()})"
    if isinstance(t, DoubleType):
        f = float(v)
        if math.isnan(f) or math.isinf(f):
            return f"CAST('{f}' AS DOUBLE)"
        return repr(f) + "D"
    if isinstance(t, (IntegerType, LongType)):
        return f"CAST({int(v)} AS {t.simpleString()})"
    if isinstance(t, BooleanType):
        return "true" if v else "false"
    if isinstance(t, StringType):
        return "'" + str(v).replace("\\", "\\\\").replace("'", "\\'") + "'"
    if isinstance(t, ArrayType):
        if len(v) == 0:
            return f"CAST(array() AS {t.simpleString()})"
        return "array(" + ", ".join(_lit(x, t.elementType) for x in v) + ")"
    if isinstance(t, StructType):
        vals = v.values() if isinstance(v, dict) else v
        parts = []
        for f, x in zip(t.fields, vals):
            parts.append(f"'{f.name}', {_lit(x, f.dataType)}")
        return "named_struct(" + ", ".join(parts) + ")"
    raise TypeError(f"unsupported literal type {t}")


def values_frame(spark: SparkSession, rows: list, schema: StructType) -> DataFrame:
    """A DataFrame holding ``rows`` (tuples in schema order) as literals."""
    cols = ", ".join(f"`{f.name}`" for f in schema.fields)
    if not rows:
        nulls = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema.fields)
        return spark.sql(f"SELECT {nulls} WHERE false")
    body = ", ".join(
        "(" + ", ".join(_lit(v, f.dataType) for v, f in zip(r, schema.fields)) + ")" for r in rows
    )
    return spark.sql(f"SELECT * FROM VALUES {body} AS t({cols})")
