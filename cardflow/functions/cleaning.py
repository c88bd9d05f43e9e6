"""Cleaning rules for single fields, written as built-in Spark expressions.

Everything here returns a ``Column`` so the rules stay inside whole-stage
code generation; no Python runs per row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# An optionally signed plain decimal: digits, then an optional point and fraction.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# A number as a quote or rate may carry it: plain decimal, optional exponent.
NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# H:MM or HH:MM, optionally followed by :SS.
CLOCK_TIME = r"^([0-9]{1,2}):([0-9]{2})(:[0-9]{2})?\z"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: ColumnOrName) -> Column:
    """Remove leading and trailing white space (including no-break spaces)."""
    return F.regexp_replace(_col(c), r"^[\s\u00A0]+|[\s\u00A0]+$", "")


def is_blank(c: ColumnOrName) -> Column:
    """True for an empty or white-space-only text, null for null."""
    return _col(c).rlike(r"^\s*$")


def blank_to_null(c: ColumnOrName) -> Column:
    """Null for a blank text, the text otherwise."""
    col = _col(c)
    return F.when(~is_blank(col), col)


def _decimal_text(c: ColumnOrName) -> Column:
    """Amount text with every '$' removed and surrounding white space ignored."""
    return F.regexp_replace(F.regexp_replace(_col(c), r"\$", ""), r"^\s+|\s+$", "")


def parse_amount(c: ColumnOrName) -> Column:
    """Signed USD amount as decimal(18,2), rounded half away from zero.

    '$-77.00' gives -77.00, '$1.005' gives 1.01; '$1,234.50', 'NaN', 'N/A' and
    blanks give null.
    """
    text = _decimal_text(c)
    exact = text.try_cast("decimal(38,18)")
    return F.when(text.rlike(PLAIN_DECIMAL), F.round(exact, 2)).try_cast("decimal(18,2)")


def abs_amount(c: ColumnOrName) -> Column:
    """Absolute amount as double, for the behavioural features ('$-77.00' gives 77.0)."""
    text = _decimal_text(c)
    return F.when(text.rlike(PLAIN_DECIMAL), F.abs(text.try_cast("decimal(38,18)"))).cast("double")


def format_txn_date(day: ColumnOrName, month: ColumnOrName, year: ColumnOrName) -> Column:
    """'Day/Month/Year' joined as sent; null when any part is null."""
    return F.concat(_col(day), F.lit("/"), _col(month), F.lit("/"), _col(year))


def flag_fraud(label: ColumnOrName) -> Column:
    """1 for exactly 'Yes', else 0 (null included)."""
    return F.when(_col(label) == "Yes", F.lit(1)).otherwise(F.lit(0)).cast("int")


def flag_chip(use_chip: ColumnOrName, values: tuple[str, ...] = ("Yes",)) -> Column:
    """1 when the chip field equals one of ``values`` exactly, else 0."""
    return F.when(_col(use_chip).isin(*values), F.lit(1)).otherwise(F.lit(0)).cast("int")


def flag_error(errors: ColumnOrName) -> Column:
    """1 when the errors field holds any non-white-space character, else 0."""
    return F.when(_col(errors).rlike(r"\S"), F.lit(1)).otherwise(F.lit(0)).cast("int")


def hour_of_day(time: ColumnOrName) -> Column:
    """The first two characters of the time as an hour 0-23, else null."""
    head = F.substring(_col(time), 1, 2)
    hour = head.try_cast("int")
    return F.when(head.rlike(r"^[0-9]{2}$") & (hour <= 23), hour)


def event_time(year: ColumnOrName, month: ColumnOrName, day: ColumnOrName, time: ColumnOrName) -> Column:
    """Event timestamp at the minute (session zone, UTC), null when invalid.

    Year, month and day are read as integers forming a real date; time is
    H:MM or HH:MM with optional seconds, which are ignored.
    """
    t = _col(time)
    ok = t.rlike(CLOCK_TIME)
    hour = F.when(ok, F.regexp_extract(t, CLOCK_TIME, 1).cast("int"))
    minute = F.when(ok, F.regexp_extract(t, CLOCK_TIME, 2).cast("int"))
    return F.try_make_timestamp(
        _col(year).try_cast("int"),
        _col(month).try_cast("int"),
        _col(day).try_cast("int"),
        hour,
        minute,
        F.lit(0).cast("decimal(8,6)"),
    )


def computed_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, where ``value`` is computed once however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def parse_quote(text: ColumnOrName) -> Column:
    """A quoted number with thousands commas, truncated toward zero ('25,410.90' gives 25410)."""

    def truncated(cleaned: Column) -> Column:
        # A cast to decimal rounds, so the fraction is cut from the text; only exponents need the value.
        digits = F.concat(F.lit("0"), F.regexp_extract(cleaned, r"^[+-]?([0-9]*)", 1)).try_cast("decimal(38,6)")
        plain = F.when(cleaned.startswith("-"), -digits).otherwise(digits)
        value = F.when(cleaned.rlike("[eE]"), cleaned.try_cast("decimal(38,6)")).otherwise(plain)
        return F.when(cleaned.rlike(NUMBER), value).try_cast("bigint")

    cleaned = F.regexp_replace(F.regexp_replace(_col(text), ",", ""), r"^[\s\u00A0]+|[\s\u00A0]+$", "")
    return computed_once(cleaned, truncated)


def parse_quote_decimal(text: ColumnOrName, scale: int = 2) -> Column:
    """A quoted number with thousands commas as decimal(18, scale), rounded half up."""
    cleaned = F.regexp_replace(F.regexp_replace(_col(text), ",", ""), r"^[\s\u00A0]+|[\s\u00A0]+$", "")
    return F.when(cleaned.rlike(NUMBER), F.round(cleaned.try_cast("decimal(38,18)"), scale)).try_cast(
        f"decimal(18,{scale})"
    )


def state_or_unknown(state: ColumnOrName) -> Column:
    """The merchant state, or 'UNKNOWN' when null or blank."""
    s = _col(state)
    return F.when(s.isNull() | is_blank(s), F.lit("UNKNOWN")).otherwise(s)
