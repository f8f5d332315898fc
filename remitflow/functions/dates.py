"""Business-day, time zone and date parsing helpers. Business days are Monday to Friday; holidays are ignored."""

from collections.abc import Callable, Iterable
from datetime import date, datetime, timedelta, timezone
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql.functions import (
    convert_timezone,
    date_add,
    datediff,
    floor,
    least,
    lit,
    pmod,
    trunc,
    unix_micros,
    when,
)

from remitflow import policy
from remitflow.schemas import DATE, INT, LONG, UTC_TIMESTAMP

# A fixed datetime, or a callable that returns the current time.
Clock = datetime | Callable[[], datetime]

_FIRST_MONDAY = date(1970, 1, 5)
_EPOCH = datetime(1970, 1, 1)
_ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def as_utc(timestamp: datetime) -> datetime:
    """Convert a datetime to naive UTC. A naive input is assumed to be in UTC already."""
    return (
        timestamp.astimezone(timezone.utc).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def real_time() -> datetime:
    """Return the current system time in UTC."""
    return datetime.now(timezone.utc)


def now(clock: Clock) -> datetime:
    """Return the clock's current time as a naive UTC datetime."""
    return as_utc(clock() if callable(clock) else clock)


def day_before(timestamp: datetime) -> date:
    """Return the day before the UTC date of `timestamp`."""
    return as_utc(timestamp).date() - timedelta(days=1)


def cutoff_has_passed(timestamp: datetime) -> bool:
    """Return whether `timestamp` is at or after the bank's daily submission cutoff."""
    local_time = (
        as_utc(timestamp)
        .replace(tzinfo=timezone.utc)
        .astimezone(ZoneInfo(policy.BANK_TIME_ZONE))
    )
    return local_time.hour >= policy.SUBMISSION_CUTOFF_HOUR


def calendar_days(start_date: date, end_date: date) -> list[date]:
    """Return all dates from `start_date` to `end_date`, inclusive."""
    return [
        start_date + timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    ]


def business_days(start_date: date, end_date: date) -> list[date]:
    """Return the business days from `start_date` to `end_date`, inclusive."""
    return [day for day in calendar_days(start_date, end_date) if day.weekday() < 5]


def with_neighbouring_days(days: Iterable[date], max_offset: int) -> set[date]:
    """Return `days` and every date within `max_offset` days of any of them."""
    return {
        day + timedelta(days=offset)
        for day in days
        for offset in range(-max_offset, max_offset + 1)
    }


def utc_literal(timestamp: datetime) -> Column:
    """Build a naive UTC timestamp literal, independent of the session time zone."""
    return lit(as_utc(timestamp).isoformat(sep=" ")).cast(UTC_TIMESTAMP)


def instant_as_utc(timestamp: Column) -> Column:
    """Convert a timestamp in the session time zone to a naive UTC timestamp."""
    return utc_literal(_EPOCH) + lit(timedelta(microseconds=1)) * unix_micros(timestamp)


def bank_time(utc_timestamp: Column) -> Column:
    """Convert a UTC timestamp to the bank's local time, accounting for daylight saving time."""
    return convert_timezone(lit("UTC"), lit(policy.BANK_TIME_ZONE), utc_timestamp)


def hours(num_hours: int) -> Column:
    """Build an interval literal of `num_hours` hours."""
    return lit(timedelta(hours=num_hours))


def whole_minutes_between(start: Column, end: Column) -> Column:
    """Return the number of whole minutes from `start` to a later `end`."""
    return floor((end - start).cast(LONG) / 60)


def parse_iso_date(text: Column) -> Column:
    """Parse a strict yyyy-MM-dd date, returning null if it is invalid. A plain cast would accept `2024-1`."""
    return when(text.rlike(_ISO_DATE), text.try_cast(DATE))


def month_start(day: Column | str) -> Column:
    """Return the first day of a date's month."""
    return trunc(day, "month")


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return trunc(day, "week")


def _business_day_index(day: Column | str) -> Column:
    """Count business days since a fixed Monday. Weekend dates share the preceding Friday's index."""
    offset = datediff(day, lit(_FIRST_MONDAY))
    return floor(offset / 7) * 5 + least(pmod(offset, 7), lit(4))


def business_days_between(start: Column | str, end: Column | str) -> Column:
    """Count business days from `start` (exclusive) to `end` (inclusive); negative if `end` is earlier."""
    return (_business_day_index(end) - _business_day_index(start)).cast(INT)


def add_business_days(day: Column | str, num_days: int) -> Column:
    """Add `num_days` business days to a date."""
    index = _business_day_index(day) + num_days
    return date_add(
        lit(_FIRST_MONDAY), (floor(index / 5) * 7 + pmod(index, 5)).cast(INT)
    )


def age_band(age_days: Column) -> Column:
    """Map an age in days to the aging bucket used in finance reports."""
    return (
        when(age_days <= 7, "0-7")
        .when(age_days <= 30, "8-30")
        .when(age_days <= 60, "31-60")
        .otherwise("61+")
    )
