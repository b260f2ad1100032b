"""Scalar Column functions: text harmonisation, ratios, exact rounding and labels."""

from .numeric import (chi_square_tail, fill_null, format_metric, gap_points,
                      representation_label, round_half_away, rounded_gap, rounded_ratio, safe_ratio)
from .text import (age_band, contains_ci, gender_or_unknown, harmonize_census_region,
                   harmonize_gender, harmonize_region, normalize_age_group,
                   normalize_gender, normalize_region, relabel, strip_all_space,
                   trim_text, try_number)

__all__ = [
    "age_band", "chi_square_tail", "contains_ci", "fill_null", "format_metric", "gap_points",
    "gender_or_unknown", "harmonize_census_region", "harmonize_gender",
    "harmonize_region", "normalize_age_group", "normalize_gender", "normalize_region",
    "relabel", "representation_label", "round_half_away", "rounded_gap",
    "rounded_ratio", "safe_ratio", "strip_all_space", "trim_text", "try_number",
]
