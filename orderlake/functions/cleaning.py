"""Column expressions for cleaning and typing raw order text.

All of them are built-in Spark expressions, so they stay inside whole-stage code
generation. Typing never raises on bad text: it gives null, and the quarantine jobs
report which values were lost that way.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# An ISO-8601 date-time: date, T or space, time with optional seconds and fraction,
# and an optional Z or numeric offset. \z anchors at the very end of the text.
ISO_DATETIME_PATTERN = (
    r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?\z"
)
_ZONE_SUFFIX_PATTERN = r"(Z|[+-]\d{2}(:?\d{2})?)\z"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: ColumnOrName) -> Column:
    """Remove spaces (only the space character) from both ends."""
    return F.trim(_col(c))


def blank_to_null(c: ColumnOrName) -> Column:
    """Empty text becomes null."""
    return F.nullif(_col(c), F.lit(""))


def token_to_null(c: ColumnOrName, token: str = "null") -> Column:
    """The exact missing-value token becomes null; any other text is kept byte for byte."""
    return F.nullif(_col(c), F.lit(token))


def has_hyphen(c: ColumnOrName) -> Column:
    """True when the text contains a hyphen, false otherwise, including for null."""
    return F.coalesce(_col(c).contains("-"), F.lit(False))


def strip_chars(c: ColumnOrName, chars: str) -> Column:
    """Delete every occurrence of each character in ``chars``."""
    return F.translate(_col(c), chars, "")


def to_int(c: ColumnOrName) -> Column:
    """Whole-number text as int; anything else (3.0, x, overflow) gives null."""
    return _col(c).try_cast("int")


def to_long(c: ColumnOrName) -> Column:
    """Whole-number text as bigint; anything else gives null."""
    return _col(c).try_cast("bigint")


def to_money(c: ColumnOrName) -> Column:
    """Numeric text as decimal(10,2), rounded half up; not a number or too large gives null."""
    return _col(c).try_cast("decimal(10,2)")


def price_to_cents(c: ColumnOrName) -> Column:
    """A catalog price (double) rounded half up to cents, as decimal(10,2)."""
    return _col(c).try_cast("decimal(10,2)")


_FIRST_SECOND, _LAST_SECOND = -62_135_596_800, 253_402_300_799


def epoch_seconds_to_timestamp(c: ColumnOrName) -> Column:
    """Unix seconds written as text to a timestamp; other text and years outside 1 to 9999 give null."""
    seconds = to_long(c)
    return F.when(seconds.between(_FIRST_SECOND, _LAST_SECOND), F.timestamp_seconds(seconds))


def iso_to_timestamp(c: ColumnOrName) -> Column:
    """ISO-8601 date-time text to an instant.

    An explicit offset or ``Z`` is honoured; text without a zone is read as UTC, whatever
    the session time zone. Text that is not an ISO date-time gives null.
    """
    text = F.trim(_col(c))
    zoned = F.when(text.rlike(_ZONE_SUFFIX_PATTERN), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(ISO_DATETIME_PATTERN), zoned.try_cast("timestamp"))


# UTC calendar fields are computed from the instant's epoch microseconds with integer
# arithmetic. Going through a local wall-clock time (session time zone) is ambiguous in
# the repeated hour when daylight saving ends, and would shift those instants by an hour.
_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def _utc_micros_of_day(c: ColumnOrName) -> Column:
    return F.pmod(F.unix_micros(_col(c)), F.lit(_MICROS_PER_DAY))


def utc_date(c: ColumnOrName) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    micros = F.unix_micros(_col(c))
    days = (micros - _utc_micros_of_day(c)) / F.lit(_MICROS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def utc_month(c: ColumnOrName) -> Column:
    """yyyy-MM of an instant in UTC; null for null."""
    d = utc_date(c)
    return F.when(d.isNotNull(), F.format_string("%04d-%02d", F.year(d), F.month(d)))


def utc_hour(c: ColumnOrName) -> Column:
    """The UTC hour of the day (0-23) of an instant."""
    return (_utc_micros_of_day(c) / F.lit(_MICROS_PER_HOUR)).cast("long").cast("int")


def utc_year(c: ColumnOrName) -> Column:
    return F.year(utc_date(c))


def line_revenue(sold_price: ColumnOrName = "product_sold_price",
                 quantity: ColumnOrName = "product_quantity") -> Column:
    """Sold price times quantity, decimal(21,2); null if either is null."""
    return _col(sold_price) * _col(quantity)


def line_profit(sold_price: ColumnOrName = "product_sold_price",
                price: ColumnOrName = "price",
                quantity: ColumnOrName = "product_quantity") -> Column:
    """(sold price - catalog price rounded half up to cents) * quantity, decimal(22,2).

    May be negative; null if any part is null. The catalog price is cast to decimal so
    that the sum stays exact.
    """
    return (_col(sold_price) - price_to_cents(price)) * _col(quantity)


def month_index(month: ColumnOrName) -> Column:
    """Months since year 0 of a yyyy-MM text, for month arithmetic."""
    m = _col(month)
    return F.substring(m, 1, 4).cast("int") * 12 + F.substring(m, 6, 2).cast("int")
