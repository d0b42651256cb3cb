"""Affine hashes modulo a prime, computed exactly on 64-bit items.

``(a*u + b) mod P`` is evaluated as ``(a*(u mod P) + b) mod P`` with a
non-negative modulo, so no product overflows for ``P < 2**31`` and negative
items hash like their mathematical residue.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _affine_mod(item: Column, a: Column, b: Column, prime: Column) -> Column:
    return F.pmod(a * F.pmod(item, prime) + b, prime)


def affine_bucket(item: Column, a: Column, b: Column, prime: Column, width: Column) -> Column:
    """Bucket ``((a*u + b) mod P) mod W`` as an int."""
    return F.pmod(_affine_mod(item, a, b, prime), width).cast("int")


def parity_sign(item: Column, a: Column, b: Column, prime: Column) -> Column:
    """+1 when ``(a*u + b) mod P`` is even, else -1."""
    return F.when(F.pmod(_affine_mod(item, a, b, prime), F.lit(2)) == 0, F.lit(1)).otherwise(
        F.lit(-1)
    )
