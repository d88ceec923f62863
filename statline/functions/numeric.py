"""Exact rounding, rates and ratios.

Results are rounded half away from zero on the exact value.  Doubles are
turned into decimals through their shortest text form (exact for inputs
with few decimal places), and ratios are computed in decimal arithmetic,
so ties such as 2.25 round to 2.3 no matter how the double was produced.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal type of values with at most 6 decimal places.
VALUE_TYPE = "decimal(20,6)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_up(value: Column | str, digits: int) -> Column:
    """Round a double half away from zero on its shortest decimal form."""
    return F.round(_col(value), digits)


def exact_ratio_sql(num: str, den: str, digits: int) -> str:
    """SQL of num / den, rounded half away from zero, computed in decimals; NULL if den is 0 or NULL."""
    return f"CAST(round(CAST({num} AS {VALUE_TYPE}) / nullif(CAST({den} AS {VALUE_TYPE}), 0), {digits}) AS DOUBLE)"


def exact_ratio(num: str, den: str, digits: int) -> Column:
    """`exact_ratio_sql` of column names or SQL expressions, as a column."""
    return F.expr(exact_ratio_sql(num, den, digits))


def scaled_long_sql(value: str, decimals: int = 6) -> str:
    """SQL of value * 10^decimals as an exact long, for values with at most that many decimals.

    Values beyond the range of longs stop at its edge instead of ending the job.
    """
    scaled = f"rint(CAST({value} AS DOUBLE) * {10 ** decimals}D)"
    return f"CAST(CASE WHEN {scaled} > 4e18D THEN 4e18D WHEN {scaled} < -4e18D THEN -4e18D ELSE {scaled} END AS BIGINT)"


def scaled_long(value: str, decimals: int = 6) -> Column:
    """`scaled_long_sql` of a column name or SQL expression, as a column."""
    return F.expr(scaled_long_sql(value, decimals))


def long_ratio(num: Column, den: Column, digits: int) -> Column:
    """num / den of integer-valued longs, rounded half away from zero, exactly.

    Pure 64-bit integer arithmetic (an integral division) and one correctly
    rounded final division, so it stays inside generated code.  NULL when
    den is 0 or either side is NULL.
    """
    n, d = num.cast("long"), den.cast("long")
    scale = 10 ** digits
    q = F.call_function("div", F.abs(n) * F.lit(2 * scale) + F.abs(d), F.abs(d) * F.lit(2))
    signed = F.when((n < 0) != (d < 0), -q).otherwise(q)
    return F.when(d != 0, signed.cast("double") / F.lit(float(scale)))


def mean_of_total_sql(total: str, count: str, digits: int, decimals: int = 6) -> str:
    """SQL of total / count, exact, rounded half away from zero; NULL if count is 0.

    `total` is a whole DECIMAL: the sum of `count` values times 10^decimals.
    """
    n, scale, unit = f"CAST({count} AS DECIMAL(38,0))", 10 ** digits, 10 ** decimals
    # floor((2 * |total| * 10^d + n * unit) / (2 * n * unit)) is |mean| * 10^d rounded half up.
    rounded = f"CAST((abs({total}) * {2 * scale} + {n} * {unit}) div ({n} * {2 * unit}) AS DOUBLE)"
    return f"CASE WHEN {count} > 0 THEN signum({total}) * {rounded} / {scale}D END"


def exact_mean_sql(value: str, digits: int, decimals: int = 6) -> str:
    """SQL of an aggregate: mean of non-NULL values, exact, rounded half away from zero.

    Values (with at most `decimals` decimal places) are summed as exact
    longs, and the rounding is an integer division over decimals, so the
    result does not depend on summation order or partitioning.  NULL when
    the group has no values.
    """
    x = scaled_long_sql(value, decimals)
    # Absurdly large values (typing errors in the input) would overflow a sum of longs.
    large = f"abs({x}) >= {10 ** 15}L"
    total = (
        f"(CAST(coalesce(sum(CASE WHEN NOT {large} THEN {x} END), 0) AS DECIMAL(38,0))"
        f" + CAST(coalesce(sum(CASE WHEN {large} THEN CAST({x} AS DECIMAL(20,0)) END), 0) AS DECIMAL(37,0)))"
    )
    return mean_of_total_sql(total, f"count({value})", digits, decimals)


def exact_mean(value: str, digits: int, decimals: int = 6) -> Column:
    """`exact_mean_sql` of a column name or SQL expression, as a column."""
    return F.expr(exact_mean_sql(value, digits, decimals))


def exact_mean_over(value: str, digits: int, window, decimals: int = 6) -> Column:
    """Window version of `exact_mean`: exact mean over the window's frame, rounded."""
    x = scaled_long(value, decimals)
    s = F.sum(x).over(window)
    n = F.count(x).over(window)
    return F.when(n > 0, long_ratio(s, n * F.lit(10 ** decimals), digits))


def per_minutes(stat: str, minutes: str, basis: int = 36, digits: int = 1) -> Column:
    """stat / minutes * basis, rounded; NULL if the stat is NULL or minutes are not positive.

    Exact for whole-number stats and minutes with up to 6 decimal places.
    """
    num = F.col(stat).cast("long") * F.lit(basis * 10 ** 6)
    return F.when(F.col(minutes) > 0, long_ratio(num, scaled_long(minutes), digits))


def true_shooting(points: Column | str, fga: Column | str, fta: Column | str, digits: int = 3) -> Column:
    """points / (2 * (fga + 0.44 * fta)), rounded; NULL unless the denominator is above 0.

    Not capped at 1.
    """
    # points / (2 * (fga + 0.44 * fta)) == 100 * points / (200 * fga + 88 * fta)
    den = _col(fga).cast("long") * F.lit(200) + _col(fta).cast("long") * F.lit(88)
    return F.when(den > 0, long_ratio(_col(points).cast("long") * F.lit(100), den, digits))


def cost_per_point_sql(salary: str, points: str) -> str:
    """SQL of dollars per point, to whole dollars; NULL unless points are above 0."""
    return f"CASE WHEN {points} > 0 THEN {exact_ratio_sql(salary, points, 0)} END"


def per_million_sql(stat: str, salary: str, digits: int = 2) -> str:
    """SQL of a statistic per million dollars of salary; NULL unless salary is above 0."""
    return f"CASE WHEN {salary} > 0 THEN {exact_ratio_sql(f'CAST({stat} AS {VALUE_TYPE}) * 1000000', salary, digits)} END"


def residual_amount(actual: Column | str, predicted: Column | str) -> Column:
    """actual - predicted to whole units; positive means paid above the prediction."""
    return round_half_up(_col(actual).cast("double") - _col(predicted), 0)


def residual_pct(actual: Column | str, predicted: Column | str) -> Column:
    """(actual - predicted) / predicted * 100 to 1 place; NULL when predicted is 0.

    A negative prediction flips the sign, as the plain formula does.
    """
    p = _col(predicted)
    return F.when(p != 0, round_half_up((_col(actual).cast("double") - p) / p * F.lit(100.0), 1))
