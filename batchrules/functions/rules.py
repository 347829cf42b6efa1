"""Business-rule columns of the bank, HR and clinic jobs.

The constants below are the rule tables the jobs apply.  Each function takes
columns and returns a ``Column``, so a rule is evaluated across a whole table
in one projection.  Callers can pass their own tables to override a rule.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from batchrules.functions.columns import (
    ColumnOrName,
    char_at,
    col,
    concat_text,
    floor_units,
    last_chars,
    last_digits_padded,
    lower_text,
    ratio_half_up,
    MICROS_PER_DAY,
    whole_years,
)
from batchrules.functions.decisions import Band, apply_decision_table, classify_bands, map_codes

# --- loyalty points ------------------------------------------------------------

# Customer type whose points depend on the amount band (matched exactly).
INDEPENDENT_WORKERS = "Trabajadores independientes"
# Points per whole 100,000 of credit: the base rate, then the independent
# workers' rates below 1,000,000, from 1,000,000 to 3,000,000 inclusive, above.
POINTS_UNIT = 100_000
POINTS_BASE_RATE = 1200
POINTS_INDEPENDENT_BANDS = (
    Band(None, 1_000_000, 1300, high_strict=True),
    Band(1_000_000, 3_000_000, 1500),
    Band(3_000_000, None, 1750, low_strict=True),
)


def full_name(*parts: ColumnOrName) -> Column:
    """Name parts joined by single spaces; a NULL part leaves its spaces.

    ``("Luis", NULL, "Rojas", "Vega")`` gives ``"Luis  Rojas Vega"``.
    """
    pieces: list[Column] = []
    for i, p in enumerate(parts):
        if i:
            pieces.append(F.lit(" "))
        pieces.append(col(p))
    return concat_text(*pieces)


def points_rate(kind: ColumnOrName, total: ColumnOrName) -> Column:
    """Points per 100,000 for a customer type and a credit total."""
    t = col(total)
    independent = classify_bands(t, POINTS_INDEPENDENT_BANDS)
    return F.when(col(kind) == F.lit(INDEPENDENT_WORKERS), independent).otherwise(
        F.lit(POINTS_BASE_RATE)
    )


def points_award(kind: ColumnOrName, total: ColumnOrName) -> Column:
    """``floor(total / 100000) * rate``; NULL when the total is NULL."""
    return (floor_units(total, POINTS_UNIT) * points_rate(kind, total)).cast("long")


# --- instalment deferral ----------------------------------------------------------

# Interest factor by credit code and number of deferred instalments:
# code 1 is 1 for one instalment and 1.005 for two; code 2 is 1.01; code 3 is
# 1.02; any other code or count has no factor.
DEFERRAL_FACTOR_TYPE = "decimal(5,3)"


def deferral_factor(code: ColumnOrName, n: ColumnOrName) -> Column:
    """Interest factor of a deferral by credit code and instalment count; NULL when unmapped."""
    c, k = col(code), col(n)
    return apply_decision_table(
        [
            ((c == 1) & (k == 1), F.lit("1.000").cast(DEFERRAL_FACTOR_TYPE)),
            ((c == 1) & (k == 2), F.lit("1.005").cast(DEFERRAL_FACTOR_TYPE)),
            (c == 2, F.lit("1.010").cast(DEFERRAL_FACTOR_TYPE)),
            (c == 3, F.lit("1.020").cast(DEFERRAL_FACTOR_TYPE)),
        ],
        default=None,
    ).cast(DEFERRAL_FACTOR_TYPE)


# Action by the customer's count of prior-year credits.
ACTION_NONE = "none"
ACTION_EXTEND = "extend"
ACTION_SETTLE_AND_EXTEND = "settle_and_extend"


def deferral_action(c: ColumnOrName) -> Column:
    """What a deferral does for a customer with ``c`` prior-year credits."""
    k = col(c)
    return (
        F.when(k <= 0, F.lit(ACTION_NONE))
        .when(k == 1, F.lit(ACTION_EXTEND))
        .otherwise(F.lit(ACTION_SETTLE_AND_EXTEND))
    )


# --- employee credentials ------------------------------------------------------


def tenure_token(hired: ColumnOrName, as_of: _dt.date) -> Column:
    """Completed years of service, followed by ``X`` when under 10.

    Empty text when the hire date is unknown.
    """
    years = whole_years(hired, as_of)
    return F.when(col(hired).isNull(), F.lit("")).otherwise(
        F.concat(years.cast("string"), F.when(years < 10, F.lit("X")).otherwise(F.lit("")))
    )


def surname_letters(status: ColumnOrName, surname: ColumnOrName) -> Column:
    """Letters of the lower-cased surname chosen by marital status.

    10, 60: the first two; 20, 30: first and last; 40: third-last then
    second-last; 50: the last one only; other statuses: empty.  Characters a
    short surname lacks are empty.
    """
    s = lower_text(surname)
    st = col(status)
    return map_codes(
        st,
        [
            (concat_text(char_at(s, 1), char_at(s, 2)), [10, 60]),
            (concat_text(char_at(s, 1), char_at(s, -1)), [20, 30]),
            (concat_text(char_at(s, -3), char_at(s, -2)), [40]),
            (char_at(s, -1), [50]),
        ],
        default=F.lit(""),
    )


def username(status_name: ColumnOrName, first_name: ColumnOrName, salary: ColumnOrName,
             dv: ColumnOrName, hired: ColumnOrName, as_of: _dt.date) -> Column:
    """Status initial (lower case), first 3 letters of the first name, its
    length, ``*``, last salary digit, check character and tenure token."""
    fn = col(first_name)
    return concat_text(
        F.lower(F.substring(col(status_name), 1, 1)),
        F.substring(fn, 1, 3),
        F.length(fn).cast("string"),
        F.lit("*"),
        (col(salary) % 10).cast("string"),
        col(dv),
        tenure_token(hired, as_of),
    )


def initial_password(run: ColumnOrName, born: ColumnOrName, salary: ColumnOrName,
                     status: ColumnOrName, surname: ColumnOrName, emp_id: ColumnOrName,
                     as_of: _dt.date) -> Column:
    """Third RUN digit, birth year + 2, last 3 digits of salary - 1, surname
    letters, employee id, month (unpadded) and year of the processing date.

    The value is predictable from personal data: it is an initial password to
    be changed, not a secret, and is never printed by the audit report.
    """
    return concat_text(
        char_at(col(run).cast("string"), 3),
        (F.year(col(born)) + 2).cast("string"),
        last_digits_padded(col(salary) - 1, 3),
        surname_letters(status, surname),
        col(emp_id).cast("string"),
        F.lit(str(as_of.month)),
        F.lit(str(as_of.year)),
    )


# --- late-payment fines ----------------------------------------------------------

FACTOR_TYPE = "decimal(3,2)"
# Age discount factor by completed years at the processing date; ages above
# 120 or unknown have no factor.
SENIOR_FACTOR_BANDS = (
    Band(None, 65, "1.00", high_strict=True),
    Band(65, 70, "0.98"),
    Band(71, 75, "0.95"),
    Band(76, 80, "0.92"),
    Band(81, 85, "0.90"),
    Band(86, 120, "0.80"),
)
# Age band labels matching the factor bands.
AGE_BAND_LABELS = (
    Band(None, 65, "<65", high_strict=True),
    Band(65, 70, "65-70"),
    Band(71, 75, "71-75"),
    Band(76, 80, "76-80"),
    Band(81, 85, "81-85"),
    Band(86, 120, "86-120"),
)


def senior_factor(age: ColumnOrName) -> Column:
    """Age discount factor of a fine; NULL above 120 or for an unknown age."""
    bands = [Band(b.low, b.high, F.lit(b.value).cast(FACTOR_TYPE), b.low_strict, b.high_strict)
             for b in SENIOR_FACTOR_BANDS]
    return classify_bands(age, bands).cast(FACTOR_TYPE)


def age_band(age: ColumnOrName) -> Column:
    """Label of the senior-discount band of an age; NULL outside every band."""
    return classify_bands(age, AGE_BAND_LABELS)


# Daily fine by specialty id; other specialties have no rate.
DAILY_FINE_RATES = {
    1200: [100, 300],
    1300: [200],
    1700: [400, 900],
    1900: [500, 600],
    1100: [700],
    2000: [1100],
    2300: [1400, 1800],
}


def daily_fine_rate(esp_id: ColumnOrName) -> Column:
    """Daily fine of a specialty; NULL for specialties without a rate."""
    return map_codes(esp_id, DAILY_FINE_RATES).cast("int")


def fine_amount_from_micros(rate: ColumnOrName, micros_late: ColumnOrName,
                            factor: ColumnOrName) -> Column:
    """``rate * days late * factor`` rounded half up to cents, exactly.

    Days are ``micros / 86,400,000,000`` unrounded; NULL if any part is NULL.
    """
    hundredths = (col(factor) * F.lit(100)).cast("decimal(38,0)")
    numerator = (
        col(rate).cast("decimal(38,0)") * col(micros_late).cast("decimal(38,0)")
    ).cast("decimal(38,0)") * hundredths
    return ratio_half_up(numerator.cast("decimal(38,0)"), MICROS_PER_DAY * 100, 2, 18)


def undiscounted_fine_from_micros(rate: ColumnOrName, micros_late: ColumnOrName) -> Column:
    """``rate * days late`` rounded half up to cents, before any age factor."""
    numerator = col(rate).cast("decimal(38,0)") * col(micros_late).cast("decimal(38,0)")
    return ratio_half_up(numerator.cast("decimal(38,0)"), MICROS_PER_DAY, 2, 18)


def days_late_rounded(micros_late: ColumnOrName) -> Column:
    """Days late rounded half up to 5 decimals, as ``decimal(12,5)``."""
    return ratio_half_up(micros_late, MICROS_PER_DAY, 5, 12)


# --- community-service roster ---------------------------------------------------

SAPU = "Servicio de Atención Primaria de Urgencia (SAPU)"
HOSPITALS = "Hospitales del área de la Salud Pública"
CESFAM = "Centros de Salud Familiar (CESFAM)"
# Destination by unit id; the mixed units go to SAPU up to this many visits
# and to hospitals above it.
DESTINATION_BY_UNIT = {
    SAPU: [100, 400],
    HOSPITALS: [300, 500, 900],
    CESFAM: [600],
}
MIXED_UNITS = [200, 700, 800, 1000]
MIXED_UNIT_SAPU_MAX_VISITS = 3
EMAIL_DOMAIN = "@medicocktk.cl"


def service_destination(uni_id: ColumnOrName, visits: ColumnOrName) -> Column:
    """Community-service destination of a doctor's unit, by visit count for mixed units."""
    u, v = col(uni_id), col(visits)
    fixed = [(u.isin(codes), F.lit(dest)) for dest, codes in DESTINATION_BY_UNIT.items()]
    mixed = F.when(v <= MIXED_UNIT_SAPU_MAX_VISITS, F.lit(SAPU)).otherwise(F.lit(HOSPITALS))
    return apply_decision_table(fixed + [(u.isin(MIXED_UNITS), mixed)])


def institutional_email(unit_name: ColumnOrName, surname: ColumnOrName,
                        run: ColumnOrName) -> Column:
    """First 2 characters of the unit, third-last and second-last characters of
    the surname, last 3 digits of the RUN and the domain; case and accents kept."""
    s = col(surname)
    return concat_text(
        F.substring(col(unit_name), 1, 2),
        char_at(s, -3),
        char_at(s, -2),
        last_chars(col(run).cast("string"), 3),
        F.lit(EMAIL_DOMAIN),
    )
