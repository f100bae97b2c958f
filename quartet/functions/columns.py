"""Column expressions shared by every table builder.

All functions take and return ``Column`` objects, so they stay inside
Spark's generated code and never run Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A landed file name ends in ``_<YYYYMMDD_HHMM>.<ext>``; the tag is that stamp.
TAG_PATTERN = r"_(\d{8}_\d{4})\.[^./]+$"
# The dataset is the file-name prefix before ``_<tag>.<ext>``.
DATASET_PATTERN = r"^(?:.*/)?(.+)_\d{8}_\d{4}\.[^./]+$"
# A quarter code as published: four digits, ``K`` and the quarter number.
PERIOD_CODE_PATTERN = r"^(\d{4})K([1-4])$"
# Only characters that a decimal number holds; Spark's cast also reads ``1d``, ``0x1p3`` and ``Infinity``.
# Matching the whole text takes a third of the time of searching it for other characters.
DECIMAL_PATTERN = r"^[\d\s.eE+-]*+\z"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def snapshot_tag(path: Column | str) -> Column:
    """``YYYYMMDD_HHMM`` stamp of a landed file name, NULL when absent."""
    return F.nullif(F.regexp_extract(_c(path), TAG_PATTERN, 1), F.lit(""))


def dataset_of(path: Column | str) -> Column:
    """File-name prefix before the tag, without the trailing ``_``."""
    return F.nullif(F.regexp_extract(_c(path), DATASET_PATTERN, 1), F.lit(""))


def parse_number(text: Column | str) -> Column:
    """Decimal text to double; blanks, ``.``, decimal commas, words, NaN and suffixed or hexadecimal forms give NULL."""
    return F.when(_c(text).rlike(DECIMAL_PATTERN), _c(text).try_cast("double"))


def parse_int(text: Column | str) -> Column:
    """Integer text (``'00'`` reads as 0) to int, NULL otherwise."""
    return _c(text).try_cast("int")


def parse_date(text: Column | str) -> Column:
    """``yyyy-MM-dd`` text to a date, NULL when unreadable."""
    return F.try_to_date(_c(text), "yyyy-MM-dd")


def normalize_quarter(code: Column | str) -> Column:
    """``1992K1`` -> ``1992Q1``; NULL unless the code is exactly a quarter code."""
    c = _c(code)
    return F.when(c.rlike(PERIOD_CODE_PATTERN), F.regexp_replace(c, "K", "Q"))


def quarter_label(d: Column | str) -> Column:
    """Date -> ``YYYYQn``."""
    d = _c(d)
    return F.concat(F.year(d).cast("string"), F.lit("Q"), F.quarter(d).cast("string"))


def quarter_start_of(year: Column, q: Column) -> Column:
    """First day of quarter ``q`` of ``year``."""
    return F.make_date(year, q * 3 - 2, F.lit(1))


def quarter_start_from_label(label: Column | str) -> Column:
    """``YYYYQn`` or ``YYYYKn`` -> the quarter's first day."""
    c = _c(label)
    y = F.regexp_extract(c, r"^(\d{4})[QK]([1-4])$", 1)
    q = F.regexp_extract(c, r"^(\d{4})[QK]([1-4])$", 2)
    return F.when(y != "", quarter_start_of(y.cast("int"), q.cast("int")))


def decade_of(d: Column | str) -> Column:
    """Calendar year rounded down to a multiple of ten."""
    return (F.floor(F.year(_c(d)) / 10) * 10).cast("int")


def series_key(*parts: Column | str) -> Column:
    """Codes joined by ``.``; NULL if any part is NULL (``concat``, not ``concat_ws``)."""
    cols: list[Column] = []
    for i, p in enumerate(parts):
        if i:
            cols.append(F.lit("."))
        cols.append(_c(p))
    return F.concat(*cols)


def period_kind(code: Column | str) -> Column:
    """Annual-average codes are integers of at least 90."""
    v = parse_int(code)
    return F.when(v >= 90, F.lit("annual_assumed_from_code")).otherwise(F.lit("unknown"))


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """num / den, NULL when either is NULL or den is 0."""
    return F.try_divide(_c(num), _c(den))


def growth_pct(x: Column, base: Column) -> Column:
    """100 * (x / base - 1), NULL on a NULL or zero base."""
    return F.lit(100.0) * (F.try_divide(x, base) - F.lit(1.0))


def percent_to_fraction(c: Column | str) -> Column:
    return _c(c) / F.lit(100.0)


def next_quarter_label(label: Column | str) -> Column:
    """``YYYYQn`` -> the label of the following quarter."""
    start = quarter_start_from_label(label)
    return quarter_label(F.add_months(start, 3))
