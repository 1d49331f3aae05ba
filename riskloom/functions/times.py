"""UTC date and time expressions that use epoch arithmetic to avoid the session time zone."""

from datetime import UTC, datetime, timedelta

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)


def as_utc(dt: datetime) -> datetime:
    """Convert ``dt`` to UTC, treating naive datetimes as UTC."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def timestamp_literal(dt: datetime) -> str:
    """Build a UTC timestamp literal."""
    return f"TIMESTAMP '{as_utc(dt).isoformat()}'"


def micros_literal(duration: timedelta) -> str:
    """Build a bigint literal for ``duration`` in microseconds."""
    return f"{duration // timedelta(microseconds=1)}L"


def shift_timestamp(ts: str, offset: timedelta) -> str:
    """Shift ``ts`` by exactly ``offset``."""
    return f"timestamp_micros(unix_micros({ts}) + {micros_literal(offset)})"


def micros_between(start: str, end: str) -> str:
    """Return ``end`` minus ``start`` in microseconds."""
    return f"(unix_micros({end}) - unix_micros({start}))"


def seconds_between(start: str, end: str) -> str:
    """Return ``end`` minus ``start`` in whole seconds, rounded toward negative infinity."""
    return f"unix_seconds(timestamp_micros({micros_between(start, end)}))"


def period_start(ts: str, duration: timedelta) -> str:
    """Return the start of the epoch-aligned window of length ``duration`` containing ``ts``."""
    return f"timestamp_micros(unix_micros({ts}) - pmod(unix_micros({ts}), {micros_literal(duration)}))"


def epoch_day(ts: str) -> str:
    """Return the number of whole UTC days from the epoch to ``ts``."""
    return f"int(floor(unix_seconds({ts}) / 86400))"


def utc_date(ts: str) -> str:
    """Return the UTC date of ``ts``."""
    return f"date_from_unix_date({epoch_day(ts)})"


def utc_month(ts: str) -> str:
    """Return the first day of the UTC month of ``ts``."""
    return f"trunc({utc_date(ts)}, 'month')"


def utc_hour(ts: str) -> str:
    """Return the UTC hour of ``ts``, from 0 to 23."""
    return f"int(pmod(unix_seconds({ts}), 86400) div 3600)"


def format_iso_timestamp(ts: str) -> str:
    """Format ``ts`` as ``YYYY-MM-DDThh:mm:ss+00:00``, with six fractional digits if nonzero."""
    utc_ntz = f"TIMESTAMP_NTZ '1970-01-01 00:00:00' + INTERVAL '1' SECOND * unix_seconds({ts})"
    micros = f"pmod(unix_micros({ts}), 1000000)"
    fraction = f"IF({micros} = 0, '', concat('.', lpad(string({micros}), 6, '0')))"
    return f"concat(replace(string({utc_ntz}), ' ', 'T'), {fraction}, '+00:00')"
