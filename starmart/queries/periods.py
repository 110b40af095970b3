"""Run dates and model cutoff dates for the predefined queries."""

from __future__ import annotations

from datetime import date

RUN_DATES = (
    date(2014, 12, 31),
    date(2015, 6, 30),
    date(2015, 12, 31),
    date(2016, 1, 31),
)
PREVIOUS_RUN_DATE, RUN_DATE = RUN_DATES[-2:]

FIRST_TRADING_DAY = date(2013, 1, 1)

# Train/test split: each model is trained on orders before its cutoff and evaluated on orders on or after it.
LATE_SHIPMENT_CUTOFF = date(2015, 7, 1)
RECOMMENDATION_CUTOFF = date(2015, 10, 1)
FORECAST_CUTOFF = date(2015, 11, 1)
