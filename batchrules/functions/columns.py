"""Scalar column transforms.

Every function returns a native Spark ``Column`` expression, so the work stays
inside whole-stage code generation: no Python runs per row.  The helpers keep
the semantics the business rules were written against: text concatenation that
treats NULL as empty, substring positions counted from either end, number masks
with a grouping separator, month steps that keep month ends, and exact decimal
arithmetic with explicit half-up rounding.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

MICROS_PER_DAY = 86_400_000_000


def col(c: ColumnOrName) -> Column:
    """Accept a column or a column name."""
    return F.col(c) if isinstance(c, str) else c


# --- text -------------------------------------------------------------------


def concat_text(*parts: ColumnOrName) -> Column:
    """Concatenate, taking a NULL part as empty text.

    Literal separators must be passed as parts (``F.lit(" ")``) so that the
    blanks around a NULL part remain, e.g. ``Luis`` NULL ``Rojas`` becomes
    ``"Luis  Rojas"``.  The result is empty text when every part is NULL.
    """
    return F.concat_ws("", *[col(p) for p in parts])


def default_if_null(c: ColumnOrName, default) -> Column:
    """Replace NULL by a default value."""
    return F.coalesce(col(c), default if isinstance(default, Column) else F.lit(default))


def char_at(c: ColumnOrName, pos: int) -> Column:
    """The single character at ``pos`` (1-based; negative counts from the end).

    A position the text does not reach gives empty text, never a neighbouring
    character.
    """
    c = col(c)
    reach = abs(pos)
    return F.when(F.length(c) >= reach, F.substring(c, pos, 1)).otherwise(F.lit(""))


def slice_text(c: ColumnOrName, pos: int, n: int | None = None) -> Column:
    """Substring from ``pos`` (1-based, negative from the end), ``n`` characters.

    Returns NULL when the start lies outside the text, instead of clamping the
    start as Spark's ``substring`` does.
    """
    c = col(c)
    length = F.length(c)
    inside = (length >= pos) if pos > 0 else (length >= -pos)
    if n is None:
        sliced = F.substring(c, pos, 2_147_483_647)
    else:
        sliced = F.substring(c, pos, n)
    return F.when(inside & (sliced != F.lit("")), sliced)


def lower_text(c: ColumnOrName) -> Column:
    """Lower case, accented letters included."""
    return F.lower(col(c))


def text_length(c: ColumnOrName) -> Column:
    """Length in characters (not bytes)."""
    return F.length(col(c))


def number_text(c: ColumnOrName) -> Column:
    """Integer as plain decimal digits."""
    return col(c).cast("string")


def last_chars(c: ColumnOrName, n: int) -> Column:
    """The last ``n`` characters (all of them when the text is shorter)."""
    return F.right(col(c).cast("string"), F.lit(n))


# --- number masks -------------------------------------------------------------


def _grouped_digits(digits: Column, sep: str) -> Column:
    """Insert ``sep`` between groups of three digits of a non-negative number."""
    return F.translate(F.format_number(digits, 0), ",", sep)


def format_run_spaced(num: ColumnOrName, dv: ColumnOrName, sep: str = ".") -> Column:
    """National id as ``'  12.345.678-5'``.

    The number is grouped by thousands, left-padded with blanks to 12
    characters, then followed by ``-`` and the check character as stored.
    A wider number keeps all its digits.
    """
    grouped = _grouped_digits(col(num), sep)
    padded = F.when(F.length(grouped) < 12, F.lpad(grouped, 12, " ")).otherwise(grouped)
    return F.concat(padded, F.lit("-"), col(dv))


def format_run_zeroed(num: ColumnOrName, dv: ColumnOrName, sep: str = ".") -> Column:
    """National id as ``' 07.654.321-K'``.

    One leading blank, the number zero-padded to 8 digits and grouped as
    ``99.999.999``, then ``-`` and the check character.  A number of more
    than 8 digits keeps them all.
    """
    digits = col(num).cast("string")
    d = F.lpad(digits, 8, "0")
    padded = F.concat(F.substring(d, 1, 2), F.lit(sep), F.substring(d, 3, 3), F.lit(sep),
                      F.substring(d, 6, 3))
    number = F.when(F.length(digits) <= 8, padded).otherwise(_grouped_digits(col(num), sep))
    return F.concat(F.lit(" "), number, F.lit("-"), col(dv))


def last_digits_padded(c: ColumnOrName, n: int = 3) -> Column:
    """The last ``n`` digits of a non-negative integer, zero-padded to ``n``."""
    return F.lpad((col(c) % F.lit(10**n)).cast("string"), n, "0")


# --- dates -------------------------------------------------------------------


def process_date(as_of: _dt.date) -> Column:
    """The processing date of a run as a literal ``date`` column."""
    return F.lit(as_of).cast("date")


def with_process_date(df, as_of: _dt.date, name: str = "fecha_proceso"):
    """Stamp every row with the run's processing date."""
    return df.withColumn(name, process_date(as_of))


def year_month(c: ColumnOrName) -> tuple[Column, Column]:
    """Calendar year and month of a date or timestamp."""
    return F.year(col(c)), F.month(col(c))


def year_bounds(year: int) -> tuple[_dt.date, _dt.date]:
    """First day of ``year`` and first day of the next year."""
    return _dt.date(year, 1, 1), _dt.date(year + 1, 1, 1)


def in_year(c: ColumnOrName, year: int) -> Column:
    """``c`` falls in calendar ``year``, written as a range so Parquet can prune.

    Works for date and timestamp_ntz columns alike.
    """
    c = col(c)
    start, end = year_bounds(year)
    return (c >= F.lit(start)) & (c < F.lit(end))


def month_start(c: ColumnOrName) -> Column:
    """First day of the month of a date or timestamp."""
    return F.trunc(col(c).cast("date"), "month")


def whole_years(start: ColumnOrName, as_of: _dt.date | Column) -> Column:
    """Completed years from ``start`` to ``as_of`` (age, tenure).

    Uses calendar months, where two month ends are a whole number of months
    apart, then truncates toward zero.
    """
    end = as_of if isinstance(as_of, Column) else process_date(as_of)
    return (F.months_between(end, col(start), False) / F.lit(12)).cast("int")


def step_month(d: Column) -> Column:
    """One month later; a month end stays a month end (30 Jan, 28 Feb, 31 Mar)."""
    return F.when(d == F.last_day(d), F.last_day(F.add_months(d, 1))).otherwise(
        F.add_months(d, 1)
    )


def step_months(c: ColumnOrName, i: ColumnOrName) -> Column:
    """``c`` stepped one month ``i`` times with :func:`step_month`.

    A day that the target month lacks is clipped to its last day, and from then
    on the date stays on month ends.
    """
    start = col(c)
    steps = col(i)
    return F.aggregate(
        F.sequence(F.lit(1), F.greatest(steps, F.lit(1))),
        start,
        lambda acc, x: F.when(x <= steps, step_month(acc)).otherwise(acc),
    )


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Elapsed microseconds from ``start`` to ``end`` (timestamp_ntz or date)."""
    return F.timestamp_diff("MICROSECOND", col(start), col(end))


def days_between(end: ColumnOrName, start: ColumnOrName) -> Column:
    """Exact elapsed days as a decimal; 36 hours is 1.5."""
    micros = micros_between(start, end).cast("decimal(20,0)")
    return micros / F.lit(MICROS_PER_DAY).cast("decimal(12,0)")


def days_between_double(end: ColumnOrName, start: ColumnOrName) -> Column:
    """Elapsed days as a double, for statistics where fractions are kept."""
    return micros_between(start, end).cast("double") / F.lit(float(MICROS_PER_DAY))


def date_text(c: ColumnOrName, fmt: str = "yyyy-MM-dd") -> Column:
    """A date or timestamp as text in the given pattern."""
    return F.date_format(col(c), fmt)


# --- exact arithmetic -----------------------------------------------------------


def int_div(a: ColumnOrName, b: ColumnOrName | int) -> Column:
    """Integer quotient truncated toward zero, exact for decimals (SQL ``div``).

    The result is a long; callers keep quotients within its range.
    """
    divisor = F.lit(b) if isinstance(b, int) else col(b)
    return F.call_function("div", col(a), divisor)


def whole_units(c: ColumnOrName, unit: int) -> Column:
    """Whole ``unit``s in ``c``, truncated toward zero (integer result)."""
    return int_div(c, unit)


def floor_units(c: ColumnOrName, unit: int) -> Column:
    """``floor(c / unit)`` as a long, exact for decimals."""
    return F.floor(col(c) / F.lit(unit).cast("decimal(12,0)")).cast("long")


def remainder(c: ColumnOrName, m: int) -> Column:
    """Remainder with the dividend's sign."""
    return col(c) % F.lit(m)


def exact_amount(c: ColumnOrName, precision: int, scale: int) -> Column:
    """Store an exact decimal expression at a fixed precision and scale."""
    return col(c).cast(f"decimal({precision},{scale})")


def ratio_half_up(numerator: ColumnOrName, denominator: int, scale: int,
                  precision: int = 38) -> Column:
    """``numerator / denominator`` rounded half up to ``scale`` decimals, exactly.

    ``numerator`` must be a non-negative integral expression.  The rounding is
    done on integers, so no intermediate decimal scale can cause a double
    rounding: ``(2 * n * 10^scale + d) div (2 * d)`` units of ``10^-scale``.
    """
    n = col(numerator).cast("decimal(38,0)")
    units = (n * F.lit(2 * 10**scale) + F.lit(denominator)).cast("decimal(38,0)")
    whole = int_div(units, F.lit(2 * denominator).cast("decimal(38,0)"))
    return (whole.cast("decimal(38,0)") / F.lit(10**scale)).cast(
        f"decimal({precision},{scale})"
    )
