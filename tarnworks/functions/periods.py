"""Truncation of ``timestamp_ntz`` columns to calendar periods."""

from pyspark.sql import Column
from pyspark.sql.functions import hour, lit, make_dt_interval, minute, second, trunc

GRAINS = ("second", "minute", "hour", "day", "week", "month", "quarter", "year")
SUB_DAY_GRAINS = GRAINS[:3]


def period_start(timestamp: Column, grain: str) -> Column:
    """Truncate a timestamp to ``grain``, returning a timestamp for sub-day grains and a date otherwise.

    Weeks start on Monday. Unlike ``date_trunc``, this never converts through the session time zone.
    """
    if grain not in GRAINS:
        raise ValueError(
            f"Unknown time grain {grain!r}; choose from {', '.join(GRAINS)}"
        )
    day = timestamp.cast("date")
    if grain in SUB_DAY_GRAINS:
        minutes = lit(0) if grain == "hour" else minute(timestamp)
        seconds = second(timestamp) if grain == "second" else lit(0)
        return day.cast("timestamp_ntz") + make_dt_interval(
            lit(0), hour(timestamp), minutes, seconds
        )
    return day if grain == "day" else trunc(day, grain)
