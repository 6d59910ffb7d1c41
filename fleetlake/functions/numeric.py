"""Rounding and exact means.

Every rounded figure rounds half away from zero.  Means are computed exactly:
each double is read as the decimal it prints as, scaled to an integer, summed
as a wide decimal and divided with integer arithmetic, so a mean sitting on a
rounding tie is never nudged by floating-point error.  A group holding a
value beyond the scaled range, or one with more decimals than the scale has,
falls back to the floating-point mean.

A mean is split into mergeable parts (``mean_parts``) that any ``groupBy``
can compute with partial aggregation, and a final expression
(``mean_from_parts``) evaluated on the aggregated row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values are scaled by 10**SCALE before summing; six decimals are what producers
# send at most as a rule, and 18 digits bound the magnitude at 10**12.
SCALE = 6


def scaled_long(col: Column) -> Column:
    """``col * 10**SCALE`` as an exact long, null when null, out of range or finer than ``SCALE`` decimals."""
    dec = col.try_cast(f"decimal(18,{SCALE})")
    return F.when(dec.cast("double") == col, (dec * F.lit(10 ** SCALE)).cast("bigint"))


def mean_parts(col: Column, prefix: str) -> list[Column]:
    """Mergeable aggregates for an exact mean of ``col``."""
    scaled = scaled_long(col)
    return [
        F.try_sum(scaled.cast("decimal(38,0)")).alias(f"{prefix}__s"),
        F.count(scaled).alias(f"{prefix}__k"),
        F.count(col).alias(f"{prefix}__n"),
        F.avg(col).alias(f"{prefix}__f"),
    ]


def merged_mean_parts(prefix: str) -> list[Column]:
    """The parts of a mean over groups whose own parts ``mean_parts`` gave."""
    s, k, n, f = (F.col(f"{prefix}__{p}") for p in "sknf")
    return [
        F.try_sum(s).alias(f"{prefix}__s"), F.sum(k).alias(f"{prefix}__k"), F.sum(n).alias(f"{prefix}__n"),
        (F.sum(f * n) / F.sum(n)).alias(f"{prefix}__f"),
    ]


def weighted_mean_parts(col: Column, weight: Column, prefix: str) -> list[Column]:
    """Mergeable aggregates for sum(col * weight) / sum(weight), exactly."""
    scaled = scaled_long(col)
    w = weight.cast("decimal(38,0)")
    both = col.isNotNull() & weight.isNotNull()
    return [
        F.try_sum(F.when(both, F.try_multiply(scaled.cast("decimal(38,0)"), w))).alias(f"{prefix}__s"),
        F.try_sum(F.when(both & scaled.isNotNull(), w)).alias(f"{prefix}__k"),
        F.try_sum(F.when(both, w)).alias(f"{prefix}__n"),
        (F.sum(F.when(both, col * weight)) / F.sum(F.when(both, weight))).alias(f"{prefix}__f"),
    ]


def mean_from_parts(prefix: str, digits: int) -> Column:
    """The exact mean rounded half away from zero to ``digits`` decimals."""
    s, k, n, f = (f"`{prefix}__{p}`" for p in "sknf")
    unit = 10 ** (SCALE - digits)
    kd = f"cast({k} as decimal(38,0))"
    num = f"try_add(try_multiply(abs({s}), 2), try_multiply({kd}, {unit}))"
    den = f"try_multiply({kd}, {2 * unit})"
    # The quotient must fit a long; beyond that the floating-point mean is used.
    fits = f"({num}) < try_multiply({den}, cast(900000000000000000 as decimal(38,0)))"
    exact = f"cast(sign({s}) * (({num}) div ({den})) as double) / {10 ** digits}"
    sql = (
        f"CASE WHEN coalesce({n}, 0) = 0 THEN CAST(NULL AS DOUBLE) "
        f"WHEN {k} = {n} AND {s} IS NOT NULL AND {num} IS NOT NULL AND {den} IS NOT NULL AND {fits} "
        f"THEN {exact} ELSE round({f}, {digits}) END"
    )
    return F.expr(sql)
