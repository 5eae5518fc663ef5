"""Date and wall-clock timestamp helpers, independent of the session and system time zones."""

from __future__ import annotations

import re
from collections.abc import Sequence
from datetime import date, datetime
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

TimeLike = datetime | date | str

EPOCH = datetime(1970, 1, 1)

ISO_DATE = "yyyy-MM-dd"
ISO_TIME = "yyyy-MM-dd HH:mm:ss"
YEAR_FIRST_FORMATS = (ISO_DATE, ISO_TIME, "yyyy/MM/dd")
MONTH_FIRST_FORMATS = ("MM-dd-yyyy", "MM/dd/yyyy")
DAY_FIRST_FORMATS = ("dd-MM-yyyy", "dd/MM/yyyy")

# Well past the year 9999 in Unix time, but small enough to avoid timestamp overflow.
_EPOCH_SECONDS_LIMIT = 10**12

_FIELD_PATTERN = re.compile("yyyy|MM|dd|HH|mm|ss")
_FORMAT_PATTERN = re.compile(
    f"(?=.*yyyy)(?=.*MM)(?=.*dd)(?:{_FIELD_PATTERN.pattern}|[-/.:T ])+"
)


def parse_day(day: date | str) -> date:
    """Validate and parse a date parameter. Strings must be exactly ``yyyy-MM-dd``."""
    text = str(day)
    if re.fullmatch(r"\d{4}-\d\d-\d\d", text, re.ASCII):
        try:
            return date.fromisoformat(text)
        except ValueError:
            pass
    raise ValueError(f"{text!r} is not a yyyy-MM-dd date")


def time_literal(moment: TimeLike) -> str:
    """Return a SQL ``TIMESTAMP_NTZ`` literal. A date is treated as midnight on that day."""
    parsed = datetime.fromisoformat(str(moment))
    if parsed.tzinfo is not None:
        raise ValueError(f"{moment} has a time zone; give a wall-clock time")
    return f"TIMESTAMP_NTZ '{parsed}'"


def in_time_range(time: str, start: TimeLike | None, end: TimeLike | None) -> Column:
    """Build a ``start <= time < end`` filter that supports pushdown. ``None`` means unbounded."""
    start_predicate = "true" if start is None else f"{time} >= {time_literal(start)}"
    end_predicate = "true" if end is None else f"{time} < {time_literal(end)}"
    return F.expr(f"{start_predicate} AND {end_predicate}")


def _format_to_regex(fmt: str) -> str:
    """Convert a datetime format to a regex. It rejects year 0 but not other invalid dates."""
    pattern = fmt.replace(".", "[.]").replace("yyyy", "(?!0000)yyyy")
    return _FIELD_PATTERN.sub(lambda match: "[0-9]" * len(match[0]), pattern)


def _to_iso_sql(text: str, fmt: str) -> str:
    """Return SQL that converts a string in ``fmt`` to the ISO format that Spark can cast."""
    if fmt in (ISO_DATE, ISO_TIME):
        return text

    def concat_fields(separator: str, *fields: str) -> str:
        field_exprs = (
            (
                f"substr({text}, {fmt.index(field) + 1}, {len(field)})"
                if field in fmt
                else "'00'"
            )
            for field in fields
        )
        return f"concat_ws('{separator}', {', '.join(field_exprs)})"

    return f"concat({concat_fields('-', 'yyyy', 'MM', 'dd')}, ' ', {concat_fields(':', 'HH', 'mm', 'ss')})"


def parse_time(text: str, formats: Sequence[str]) -> Column:
    """Parse ``text`` with the first format that fully matches and gives a valid date, else null.

    Formats consist of ``yyyy``, ``MM``, ``dd``, ``HH``, ``mm``, ``ss`` and separators. Each is
    checked with a regex before casting, avoiding costly parser exceptions on non-matching rows.
    """
    parse_exprs = []
    for fmt in formats:
        if not _FORMAT_PATTERN.fullmatch(fmt):
            raise ValueError(f"{fmt!r} is not a layout with a year, a month and a day")
        matches_format = rf"octet_length({text}) = {len(fmt)} AND {text} RLIKE r'\A{_format_to_regex(fmt)}'"
        parse_exprs.append(
            f"if({matches_format}, try_cast({_to_iso_sql(text, fmt)} AS timestamp_ntz), NULL)"
        )
    return F.expr(f"coalesce({', '.join(parse_exprs)})")


def parse_event_time(text: str) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` with up to six optional fractional digits; null if invalid."""
    pattern = rf"\A{_format_to_regex(ISO_TIME)}(?:[.][0-9]{{1,6}})?\z"
    return F.expr(
        f"if({text} RLIKE r'{pattern}', try_cast({text} AS timestamp_ntz), NULL)"
    )


def month_start(time: str) -> Column:
    """Return the first day of the month as a date."""
    return F.expr(f"trunc(date({time}), 'month')")


def from_epoch(seconds: str, zone: str = "UTC") -> Column:
    """Unix seconds as the time shown by the clocks of a named zone, such as Europe/Helsinki.

    It is null outside the years 1 to 9999, where there is no calendar date.
    """
    safe_seconds = f"if({seconds} > -{_EPOCH_SECONDS_LIMIT} AND {seconds} < {_EPOCH_SECONDS_LIMIT}, {seconds}, NULL)"
    utc_time = f"timestampadd(SECOND, {safe_seconds}, {time_literal(EPOCH)})"
    local_time = (
        utc_time
        if zone == "UTC"
        else f"convert_timezone('UTC', '{ZoneInfo(zone)}', {utc_time})"
    )
    min_time, max_time = map(time_literal, (datetime.min, datetime.max))
    return F.expr(
        f"if({local_time} >= {min_time} AND {local_time} <= {max_time}, {local_time}, NULL)"
    )


def elapsed_days(start: str, end: str) -> Column:
    """Count full 24-hour periods. From 23:00 to 01:00 this gives 0, while ``datediff`` gives 1."""
    return F.expr(f"({end} - {start}) div INTERVAL '1' DAY")


def seconds_since_midnight(time: str) -> Column:
    """Return the wall-clock time of day in seconds, from 0 to 86399."""
    return F.expr(f"hour({time}) * 3600 + minute({time}) * 60 + second({time})")


def format_duration(seconds: str, with_seconds: bool = True) -> Column:
    """Format whole seconds as ``HH:MM:SS`` or ``HH:MM``. Hours do not wrap at 24."""
    abs_seconds = f"abs(bigint({seconds}))"
    hours_sql = f"if({seconds} < 0, '-', ''), if({abs_seconds} < 36000, '0', ''), string({abs_seconds} div 3600)"
    sub_hour_parts = [f"{abs_seconds} div 60 % 60", f"{abs_seconds} % 60"][
        : 2 if with_seconds else 1
    ]
    suffix_sql = ", ".join(
        f"':', lpad(string({part}), 2, '0')" for part in sub_hour_parts
    )
    return F.expr(f"concat({hours_sql}, {suffix_sql})")
