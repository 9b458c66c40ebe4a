"""Column-expression helpers shared by the operators.

All of them build JVM-side expressions, so plans stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """NaN becomes NULL; other values pass through."""
    return F.nanvl(col(c), F.lit(None).cast("double"))


def clip(c, lo: float, hi: float) -> Column:
    """Clip into [lo, hi] keeping NULL (``least``/``greatest`` would drop it)."""
    c = col(c)
    return F.when(c < F.lit(lo), F.lit(lo)).when(c > F.lit(hi), F.lit(hi)).otherwise(c)


def safe_div(a, b) -> Column:
    """a / b, NULL when b is 0 or either side is NULL (ANSI-safe)."""
    return F.try_divide(col(a), col(b))


def is_true(c) -> Column:
    """A predicate as a never-NULL boolean: NULL comparisons are false."""
    return F.coalesce(col(c), F.lit(False))


def ladder(value, rules, otherwise=0) -> Column:
    """First matching rule wins; ``rules`` are (op, threshold, points)."""
    value = col(value)
    expr = None
    for op, threshold, points in rules:
        cond = value > F.lit(threshold) if op == ">" else value < F.lit(threshold)
        expr = F.when(cond, F.lit(points)) if expr is None else expr.when(cond, F.lit(points))
    return expr.otherwise(F.lit(otherwise))


def any_of(predicates) -> Column:
    """OR of predicates, each NULL read as false."""
    out = F.lit(False)
    for p in predicates:
        out = out | is_true(F.expr(p) if isinstance(p, str) else p)
    return out


def hashed_uniform(*parts) -> Column:
    """Uniform draw in [0, 1) from a 64-bit hash of the given columns.

    It depends only on the values, so it is stable under any partitioning,
    file order or task retry.
    """
    h = F.xxhash64(*[col(p) for p in parts])
    # Keep 53 bits so the double is exact, then scale into [0, 1).
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(1 << 53))


def hashed_normal(*parts) -> Column:
    """Standard normal draw by Box-Muller on two hashed uniforms."""
    u1 = hashed_uniform(*parts, F.lit("u1"))
    u2 = hashed_uniform(*parts, F.lit("u2"))
    # 1 - u lies in (0, 1], so the logarithm is finite.
    return F.sqrt(F.lit(-2.0) * F.log(F.lit(1.0) - u1)) * F.cos(F.lit(2.0 * 3.141592653589793) * u2)
