"""Decision columns: value bands, code lists and first-match rule tables.

All three compile to one chained ``CASE WHEN`` expression, evaluated inside the
generated code of the stage that needs it.  An input that matches no rule gives
NULL unless a default is given, which is how the business rules report codes
they do not know.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from batchrules.functions.columns import ColumnOrName, col


def _lit(v) -> Column:
    return v if isinstance(v, Column) else F.lit(v)


@dataclass(frozen=True)
class Band:
    """A value band: ``low <= x <= high``; an open end is ``None``.

    ``low_strict``/``high_strict`` turn an end into ``<`` / ``>``.
    """

    low: object | None
    high: object | None
    value: object
    low_strict: bool = False
    high_strict: bool = False

    def test(self, x: Column) -> Column:
        cond = F.lit(True)
        if self.low is not None:
            cond = cond & ((x > _lit(self.low)) if self.low_strict else (x >= _lit(self.low)))
        if self.high is not None:
            cond = cond & ((x < _lit(self.high)) if self.high_strict else (x <= _lit(self.high)))
        return cond


def classify_bands(c: ColumnOrName, bands: Sequence[Band], default=None) -> Column:
    """The value of the first band containing ``c``; ``default`` (NULL) otherwise."""
    x = col(c)
    out = None
    for band in bands:
        cond = band.test(x)
        out = F.when(cond, _lit(band.value)) if out is None else out.when(cond, _lit(band.value))
    if out is None:
        return _lit(default)
    return out.otherwise(_lit(default)) if default is not None else out


def map_codes(c: ColumnOrName, mapping: Mapping[object, Iterable[object]] | Sequence[tuple],
              default=None) -> Column:
    """Map lists of codes to values: ``{value: [code, ...]}``; others give ``default``."""
    x = col(c)
    items = mapping.items() if isinstance(mapping, Mapping) else mapping
    out = None
    for value, codes in items:
        cond = x.isin(list(codes))
        out = F.when(cond, _lit(value)) if out is None else out.when(cond, _lit(value))
    if out is None:
        return _lit(default)
    return out.otherwise(_lit(default)) if default is not None else out


def apply_decision_table(rules: Sequence[tuple[Column, object]], default=None) -> Column:
    """First-match rule table over any columns: ``[(condition, value), ...]``.

    A value may itself be a column expression, so tables can nest.
    """
    out = None
    for cond, value in rules:
        out = F.when(cond, _lit(value)) if out is None else out.when(cond, _lit(value))
    if out is None:
        return _lit(default)
    return out.otherwise(_lit(default)) if default is not None else out
