"""UTC time helpers that do not depend on the session or system time zone."""

from collections.abc import Iterable
from datetime import UTC, date, datetime
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400

TimeLike = str | date | datetime


def to_utc(value: TimeLike) -> datetime:
    """Convert an ISO string, date or datetime to a UTC datetime. Naive values are read as UTC."""
    if not isinstance(value, datetime):
        value = datetime.fromisoformat(str(value))
    return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)


def current_second_literal() -> Column:
    """Return the current time in whole seconds, captured at call time rather than job execution."""
    return F.lit(datetime.now(UTC).replace(microsecond=0))


def in_time_range(
    column: str, start: TimeLike | None = None, end: TimeLike | None = None
) -> Column:
    """Check whether a timestamp is in `[start, end)`. Nulls pass only if both bounds are None."""
    condition = F.lit(True)
    if start is not None:
        condition &= F.col(column) >= to_utc(start)
    if end is not None:
        condition &= F.col(column) < to_utc(end)
    return condition


def epoch_day_sql(column: str) -> str:
    """Return SQL for the number of whole UTC days from the Unix epoch to a timestamp."""
    return f"int(floor(unix_seconds({column}) / {SECONDS_PER_DAY}))"


def day_pruning_filter(
    column: str, epoch_days: Iterable[int], max_spans: int = 16
) -> Column:
    """Build a data-skipping predicate that keeps nulls and all timestamps on the given days.

    The days are covered by up to `max_spans` ranges, split at the largest gaps, so other days may
    also pass.
    """
    days = sorted(epoch_days)
    gaps = [
        (prev_day, next_day)
        for prev_day, next_day in pairwise(days)
        if next_day > prev_day + 1
    ]
    largest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: max_spans - 1]
    bounds = sorted(days[:1] + [day for gap in largest_gaps for day in gap] + days[-1:])
    predicates = [
        f"{column} >= timestamp_seconds({first * SECONDS_PER_DAY})"
        f" AND {column} < timestamp_seconds({(last + 1) * SECONDS_PER_DAY})"
        for first, last in zip(bounds[::2], bounds[1::2])
    ]
    return F.expr(" OR ".join([*predicates, f"{column} IS NULL"]))


def utc_date(column: str) -> Column:
    return F.expr(f"date_from_unix_date({epoch_day_sql(column)})")


def utc_month(column: str) -> Column:
    """Format the UTC month of a timestamp as `yyyy-MM`."""
    return F.date_format(utc_date(column), "yyyy-MM")


def format_utc_timestamp(column: str) -> Column:
    """Format a timestamp as `yyyy-MM-ddTHH:mm:ss` in UTC."""
    seconds = f"pmod(unix_seconds({column}), {SECONDS_PER_DAY})"
    time_sql = f"printf('T%02d:%02d:%02d', {seconds} div 3600, {seconds} div 60 % 60, {seconds} % 60)"
    return F.concat(utc_date(column).cast("string"), F.expr(time_sql))


def has_valid_time_span() -> Column:
    """Check that `0 <= start_ms < end_ms`. The result is never null."""
    return F.expr("coalesce(0 <= start_ms AND start_ms < end_ms, false)")
