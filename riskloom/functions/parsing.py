"""Parse strings into typed values. Invalid input becomes null and never raises an error.

Spark's casts accept values that are invalid in a record ('7.5f', 'y', a time without a date), so
each cast is guarded by a pattern. The parsers expect trimmed input.
"""

from riskloom.functions.sql import is_finite, is_in, quoted

# The code points with the Unicode property White_Space.
ASCII_WHITESPACE = "\t\n\v\f\r "
UNICODE_WHITESPACE = ASCII_WHITESPACE + (
    "\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Accepted boolean strings, in lowercase.
TRUE_VALUES = ("1", "true", "t", "yes")
FALSE_VALUES = ("0", "false", "f", "no")

_INTEGER_PATTERN = r"^[+-]?\d++\z"
_DECIMAL_PATTERN = r"^[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_UTC_OFFSET_PATTERN = r"(?:Z|[+-](?:[01]\d|2[0-3]):?[0-5]\d)"
_TIMESTAMP_PATTERN = rf"^{_DATE_PATTERN}(?:[T ]\d\d(?::\d\d(?::\d\d(?:\.\d++)?)?)?{_UTC_OFFSET_PATTERN}?)?\z"
# The common format, with seconds and a time zone, can be cast without normalization.
_CASTABLE_TIMESTAMP_PATTERN = rf"^(?!0001|9999){_DATE_PATTERN}[T ]\d\d:\d\d:\d\d(?:\.\d++)?(?:Z|[+-](?:0\d|1[0-7]):[0-5]\d)\z"

# Inclusive bounds of the years 1 to 9999, in microseconds since the epoch.
_FIRST_MICROS = -62_135_596_800_000_000
_LAST_MICROS = 253_402_300_799_999_999


def trim_whitespace(text: str) -> str:
    """Strip leading and trailing Unicode whitespace from ``text``.

    Trimming cost grows with the size of the trim set, so ASCII text uses the smaller ASCII set.
    """
    is_ascii = f"octet_length({text}) = length({text})"
    return f"btrim({text}, IF({is_ascii}, {quoted(ASCII_WHITESPACE)}, {quoted(UNICODE_WHITESPACE)}))"


def parse_integer(text: str) -> str:
    """Parse ASCII digits with an optional sign as a 32-bit integer."""
    return f"IF({text} RLIKE {quoted(_INTEGER_PATTERN)}, try_cast({text} AS INT), NULL)"


def parse_decimal(text: str) -> str:
    """Parse a finite ASCII number with optional sign, decimal point and exponent as a double."""
    value = f"try_cast({text} AS DOUBLE)"
    return f"IF({text} RLIKE {quoted(_DECIMAL_PATTERN)} AND {is_finite(value)}, {value}, NULL)"


def parse_cents(text: str) -> str:
    """Parse a valid amount, rounding half up to cents without first converting to a double."""
    return f"try_cast({text} AS DECIMAL(18, 2))"


def parse_flag(text: str) -> str:
    """Parse a boolean from ``TRUE_VALUES`` or ``FALSE_VALUES``, ignoring case."""
    lowercased = f"lower({text})"
    return (
        f"CASE WHEN {is_in(lowercased, FALSE_VALUES)} THEN false"
        f" WHEN {is_in(lowercased, TRUE_VALUES)} THEN true END"
    )


def _null_if_out_of_range(micros: str) -> str:
    """Return ``micros``, or null if it falls outside the years 1 to 9999.

    Each bound is shifted to the corresponding bigint limit, so out-of-range values overflow to
    null. Unlike a comparison, this avoids repeating the long input expression.
    """
    upper_shift = 2**63 - 1 - _LAST_MICROS
    lower_shift = 2**63 + _FIRST_MICROS
    return f"try_subtract(try_add({micros}, {upper_shift}L) - {upper_shift}L, {lower_shift}L) + {lower_shift}L"


def parse_time(text: str) -> str:
    """Parse a valid ``YYYY-MM-DD[(T| )hh[:mm[:ss[.fraction]]][Z|+hh[:]mm]]`` timestamp.

    UTC is assumed if there is no offset. Omitted fields default to 0 and the fraction is truncated
    to microseconds. The result is null if the offset moves it outside the years 1 to 9999, since
    it could not be serialized again.
    """
    local_time = f"regexp_extract({text}, '^.{{10}}[^Z+-]*', 0)"
    padded = f"concat({local_time}, substr('0000-00-00T00:00:00', length({local_time}) + 1), 'Z')"
    hhmm = f"try_cast(replace(regexp_substr(substr({text}, 11), '[+-].*'), ':', '') AS BIGINT)"
    offset_minutes = f"coalesce({hhmm} div 100 * 60 + {hhmm} % 100, 0)"
    utc_micros = (
        f"unix_micros(try_cast({padded} AS TIMESTAMP)) - {offset_minutes} * 60000000"
    )
    return (
        f"CASE WHEN {text} RLIKE {quoted(_CASTABLE_TIMESTAMP_PATTERN)} THEN try_cast({text} AS TIMESTAMP)"
        f" WHEN {text} RLIKE {quoted(_TIMESTAMP_PATTERN)}"
        f" THEN timestamp_micros({_null_if_out_of_range(utc_micros)}) END"
    )
