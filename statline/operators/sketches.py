"""Approximate aggregates with stated error bounds.

Both sketches merge map-side (HyperLogLog++ registers, Greenwald-Khanna
summaries), so a season holding most of the rows never moves whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Standard error of the distinct-count sketch; 1% keeps a 5% bound at 5 sigma.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most 1 / accuracy of the rows.
QUANTILE_ACCURACY = 10_000


def approx_distinct(col: Column | str, rsd: float = DISTINCT_RSD) -> Column:
    """Estimated number of distinct non-NULL values (HyperLogLog++), as a double."""
    return F.approx_count_distinct(col, rsd).cast("double")


def approx_quantiles(col: Column | str, probabilities: Sequence[float], accuracy: int = QUANTILE_ACCURACY) -> Column:
    """Array of values at the given ranks, rank error at most 1 / accuracy."""
    return F.percentile_approx(col, list(probabilities), accuracy)
