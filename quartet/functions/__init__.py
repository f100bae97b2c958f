"""Column-level functions: parsing, period arithmetic, keys and ratios."""

from quartet.functions.columns import (
    dataset_of,
    decade_of,
    growth_pct,
    next_quarter_label,
    normalize_quarter,
    parse_date,
    parse_int,
    parse_number,
    percent_to_fraction,
    period_kind,
    quarter_label,
    quarter_start_from_label,
    quarter_start_of,
    safe_ratio,
    series_key,
    snapshot_tag,
)

__all__ = [
    "dataset_of",
    "decade_of",
    "growth_pct",
    "next_quarter_label",
    "normalize_quarter",
    "parse_date",
    "parse_int",
    "parse_number",
    "percent_to_fraction",
    "period_kind",
    "quarter_label",
    "quarter_start_from_label",
    "quarter_start_of",
    "safe_ratio",
    "series_key",
    "snapshot_tag",
]
