"""Column expressions: lenient parsing, exact rounding, rates and ratios.

Every function returns a JVM-side `Column`, or its SQL text where views need it; none needs a Python UDF.
"""

from statline.functions.parsing import (
    home_flag,
    is_plain_decimal,
    normalize_name,
    parse_game_date,
    parse_minutes,
    parse_money,
)
from statline.functions.numeric import (
    cost_per_point_sql,
    exact_mean,
    exact_mean_over,
    exact_mean_sql,
    exact_ratio,
    mean_of_total_sql,
    per_million_sql,
    per_minutes,
    residual_amount,
    residual_pct,
    round_half_up,
    scaled_long,
    true_shooting,
)

__all__ = [
    "cost_per_point_sql", "exact_mean", "exact_mean_over", "exact_mean_sql", "exact_ratio",
    "home_flag", "is_plain_decimal", "mean_of_total_sql", "normalize_name", "parse_game_date", "parse_minutes", "parse_money", "per_million_sql",
    "per_minutes", "residual_amount", "residual_pct", "round_half_up", "scaled_long", "true_shooting",
]
