"""DataFrame operators: filters, projections, renames and aggregations."""

from fareline.operators.aggregate import by_keys, total
from fareline.operators.approx import approx_distinct, approx_quantiles
from fareline.operators.compare import count_differences, side_by_side
from fareline.operators.measures import MEASURES, GroupedMeasure, Measure, as_measure
from fareline.operators.ranks import EXACT_MEDIAN, exact_median
from fareline.operators.periods import by_period
from fareline.operators.positions import with_positions

__all__ = [
    "EXACT_MEDIAN",
    "GroupedMeasure",
    "MEASURES",
    "Measure",
    "approx_distinct",
    "approx_quantiles",
    "as_measure",
    "by_keys",
    "by_period",
    "count_differences",
    "exact_median",
    "side_by_side",
    "total",
    "with_positions",
]
