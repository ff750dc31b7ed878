"""Arithmetic on `timestamp_ntz` values interpreted as UTC. Results are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def seconds_between(start: str, end: str) -> Column:
    """Return the exact elapsed seconds, including fractions, between two SQL timestamp expressions."""
    return F.expr(f"CAST(({end}) - ({start}) AS DECIMAL(18, 6))")


def epoch_seconds(ts: str) -> Column:
    """Return the seconds since the Unix epoch, rounded down."""
    return F.floor(seconds_between(_EPOCH, ts)).cast("bigint")


def from_epoch_seconds(seconds: str) -> Column:
    return F.expr(f"{_EPOCH} + make_dt_interval(0, 0, 0, {seconds})")


def time_bucket(ts: str, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width, epoch-aligned bucket that contains the timestamp."""
    return F.floor(epoch_seconds(ts) / bucket_seconds)


def truncate_to_hour(ts: str) -> Column:
    return F.expr(
        f"make_timestamp_ntz(year({ts}), month({ts}), day({ts}), hour({ts}), 0, 0)"
    )


def truncate_to_minute(ts: str) -> Column:
    return F.expr(f"({ts}) - make_dt_interval(0, 0, 0, extract(SECOND FROM {ts}))")


def format_minute(ts: Column) -> Column:
    """Format a timestamp as ISO 8601 with minute precision, such as `2025-03-02T07:05Z`."""
    return F.regexp_replace(ts.cast("string"), r" (\d\d:\d\d).*", "T$1Z")


def format_duration(seconds: Column) -> Column:
    """Format a duration like `125m 7s`, rounded down to whole seconds. Return null if it is negative."""
    total_seconds = F.floor(seconds).cast("bigint")
    return F.when(
        total_seconds >= 0,
        F.format_string("%dm %ds", F.floor(total_seconds / 60), total_seconds % 60),
    )
