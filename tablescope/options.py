"""Thresholds and caps used by the profiling rules, in one place."""

from __future__ import annotations

from dataclasses import dataclass, field

# Outcome column names, in priority order; matched on the whole lower-cased name.
TARGET_NAMES = ("quality", "target", "label", "outcome", "y", "churn", "converted", "conversion")

# Name fragments of numeric columns that should never hold negative values.
NON_NEGATIVE_HINTS = (
    "count", "qty", "quantity", "age", "duration", "days", "minutes",
    "hours", "revenue", "sales", "price", "amount",
)

# Cell texts that a CSV reader treats as missing values (exact match, case counts).
MISSING_TOKENS = (
    "", "NA", "N/A", "n/a", "<NA>", "#NA", "#N/A", "#N/A N/A", "NULL", "null",
    "None", "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

# Cell texts read as booleans.
BOOLEAN_TOKENS = ("True", "False", "TRUE", "FALSE", "true", "false")


@dataclass(frozen=True)
class ProfileOptions:
    top_values: int = 5
    fence: float = 1.5
    pair_floor: float = 0.3
    target_floor: float = 0.15
    skew_floor: float = 1.0
    outlier_rate_floor: float = 0.02
    id_ratio: float = 0.98
    id_max_null_frac: float = 0.2
    missing_threshold: float = 0.3
    date_rate: float = 0.9
    strong_correlation: float = 0.7
    top_n: int = 6
    heatmap_columns: int = 12
    class_limit: int = 10
    histogram_bins: int = 20
    quantile_bins: int = 8
    width_bins: int = 8
    binned_min_pairs: int = 30
    binned_min_distinct: int = 8
    target_min_rows: int = 10
    date_candidates: int = 10
    row_cap: int = 200_000
    max_upload_bytes: int = 52_428_800
    dialect_sample_chars: int = 50_000
    # Rank accuracy of the sketch that brackets exact quantiles; the exact pass
    # then reads only about 6 / accuracy of each column's values per quantile.
    quantile_accuracy: int = 10_000
    # Columns with at most this many values skip the sketch and rank all values.
    quantile_full_rank_max: int = 50_000
    # Largest number of values one exact-rank window may hold; larger brackets
    # are narrowed first with a sketch grid of ``quantile_refine_grid`` points.
    quantile_window_max: int = 5_000_000
    quantile_refine_grid: int = 1000
    # Line numbers per block in the running aggregates over a file's lines.
    line_block: int = 1 << 16
    target_names: tuple = field(default=TARGET_NAMES)
    non_negative_hints: tuple = field(default=NON_NEGATIVE_HINTS)


DEFAULT = ProfileOptions()
