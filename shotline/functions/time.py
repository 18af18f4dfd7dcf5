"""Time arithmetic used by look-back windows and reports."""

from pyspark.sql import Column, functions as F


def next_midnight(ts: Column) -> Column:
    """The first midnight strictly after ``ts`` (day truncation plus one day)."""
    return F.date_trunc("DAY", ts) + F.expr("INTERVAL 1 DAY")


def months_before(ts: Column, months: int) -> Column:
    """``ts`` moved back by whole calendar months, keeping the time of day."""
    return F.timestamp_add("MONTH", F.lit(-months), ts)


def epoch_seconds(ts: Column) -> Column:
    return F.unix_seconds(ts)
