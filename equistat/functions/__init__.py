"""Column expressions shared by the operators; all run inside the JVM."""

from equistat.functions.hashing import affine_bucket, parity_sign
from equistat.functions.text import (
    decimal_field_ok,
    non_finite_word,
    parse_int64,
    strip_ws,
)
from equistat.functions.vectors import (
    all_finite,
    sq_dist,
    sq_norm,
)

__all__ = [
    "affine_bucket",
    "parity_sign",
    "decimal_field_ok",
    "non_finite_word",
    "parse_int64",
    "strip_ws",
    "all_finite",
    "sq_dist",
    "sq_norm",
]
