"""Business constants and job configuration."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, fields
from datetime import date, timedelta
from pathlib import Path

from waybill.functions.periods import Period

# Prices are quoted in this currency. Rates are in units of a currency per 1 EUR.
SALES_CURRENCY = "BRL"

# Date range for which exchange rates are loaded.
RATE_PERIOD = Period(date(2016, 1, 1), date(2018, 12, 31))

# Period with stable order volume; the weeks outside it have too few orders to compare.
ANALYSIS_PERIOD = Period(date(2017, 1, 1), date(2018, 8, 31))

# Periods used for the year-on-year comparison.
BASE_PERIOD = Period(date(2017, 1, 1), date(2017, 8, 31))
CURRENT_PERIOD = Period(date(2018, 1, 1), date(2018, 8, 31))

# The order export is a snapshot as of the start of this day.
EXPORT_DAY = date(2018, 9, 17)

# Demand lookback window for inventory planning: the 52 weeks before the export.
DEMAND_WINDOW = Period(EXPORT_DAY - timedelta(weeks=52), EXPORT_DAY - timedelta(days=1))

# Models are trained on data available before this date and predict from this date onward.
TRAINING_CUTOFF = date(2018, 5, 1)

# History used for demand forecasting: 78 weeks, Monday to Sunday.
DEMAND_HISTORY = Period(date(2017, 1, 2), date(2018, 7, 1))

# Terminal order statuses, after normalization.
DELIVERED_STATUS = "delivered"
CANCELED_STATUSES = ("canceled", "unavailable")

# Reviews at or below this score count as complaints.
COMPLAINT_MAX_SCORE = 2

# Placeholder for a category or state missing from the master data.
UNKNOWN = "unknown"

# English names for categories missing from the translation table.
CATEGORY_OVERRIDES = {
    "pc_gamer": "pc_gamer",
    "portateis_cozinha_e_preparadores_de_alimentos": "portable_kitchen_and_food_preparers",
}

# A control total passes the quality gate if it differs by less than half a cent.
QUALITY_GATE_TOLERANCE = 0.005


@dataclass(frozen=True)
class Settings:
    """Per-deployment configuration for the daily job.

    ``export_files`` overrides the default ``<export>.csv`` file names, and ``csv_options`` holds extra reader options.
    Both are keyed by export name. ``partition_facts`` partitions both fact tables by purchase date, which costs one
    shuffle per table and enables partition pruning on read.
    """

    rate_period: Period = RATE_PERIOD
    analysis_period: Period = ANALYSIS_PERIOD
    canceled_statuses: Sequence[str] = CANCELED_STATUSES
    complaint_max_score: int = COMPLAINT_MAX_SCORE
    category_overrides: Mapping[str, str] = field(
        default_factory=CATEGORY_OVERRIDES.copy
    )
    gate_tolerance: float = QUALITY_GATE_TOLERANCE
    partition_facts: bool = False
    export_files: Mapping[str, str] = field(default_factory=dict)
    csv_options: Mapping[str, Mapping[str, str | bool]] = field(default_factory=dict)

    @classmethod
    def from_file(cls, path: str | Path) -> "Settings":
        """Load settings from a JSON file, using defaults for missing keys. Periods are lists of two ISO dates."""
        values = json.loads(Path(path).read_text(encoding="utf-8"))
        types = {setting.name: setting.type for setting in fields(cls)}
        if unknown := values.keys() - types.keys():
            raise ValueError(
                f"unknown settings in {path}: {', '.join(sorted(unknown))}"
            )
        periods = {
            name: Period(*map(date.fromisoformat, values[name]))
            for name in values
            if types[name] is Period
        }
        return cls(**values | periods)


DEFAULTS = Settings()
