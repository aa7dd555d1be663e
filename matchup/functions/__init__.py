"""Column expressions shared by the jobs."""

from matchup.functions.columns import (
    away_flag,
    full_name,
    home_flag,
    is_blank,
    org_of,
    outcome_label,
    paired_record,
    rate,
    record_label,
    roster_key,
    season_start,
)

__all__ = [
    "roster_key",
    "season_start",
    "org_of",
    "full_name",
    "outcome_label",
    "home_flag",
    "away_flag",
    "record_label",
    "paired_record",
    "rate",
    "is_blank",
]
