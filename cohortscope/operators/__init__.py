"""General DataFrame operators: filters, joins, aggregates, windows, sorts, reshaping."""

from .aggregates import (aggregate_by, count_by, count_distinct_by, count_where_by,
                         distinct_rows, mean_by, sum_by)
from .joins import enrich_geography, full_join_with_status, left_lookup, outer_merge, reconcile
from .ordering import category_rank, sort_by, sort_by_category, top_rows
from .relational import (clean_columns, filter_contains, filter_domain, filter_not_null,
                         project, slice_report, standardize_year_column)
from .reshape import pivot_measure, stack_metrics, unpivot_measures

__all__ = [
    "aggregate_by", "category_rank", "clean_columns", "count_by", "count_distinct_by",
    "count_where_by", "distinct_rows", "enrich_geography", "filter_contains",
    "filter_domain", "filter_not_null", "full_join_with_status", "left_lookup", "mean_by",
    "outer_merge", "pivot_measure", "project",
    "reconcile", "slice_report", "sort_by",
    "sort_by_category", "stack_metrics", "standardize_year_column", "sum_by", "top_rows",
    "unpivot_measures",
]
