"""Run parameters shared by the jobs."""

from __future__ import annotations

import datetime as dt

# Reporting date of a run: ages are counted in its year and look-back windows
# end at its midnight (UTC). Daily runs pass their own date.
RUN_DATE = dt.date(2025, 5, 15)

# Event-time bounds of the stream jobs.
PROFILE_JOIN_MS = 30 * 60 * 1000
ORDER_JOIN_MS = 2 * 60 * 1000
PROFILE_LATENESS_MS = 20_000
RAW_LATENESS_MS = 3_000
# Page-log records may arrive two days late.
LOG_LATENESS_MS = 3 * 86_400_000
SNAPSHOT_WINDOW_MS = 2 * 60 * 1000

# Database whose change log is captured.
SHOP_DB = "shop_rt"


def run_midnight_ms(as_of: dt.date) -> int:
    return int(dt.datetime(as_of.year, as_of.month, as_of.day, tzinfo=dt.timezone.utc).timestamp() * 1000)
