"""The country attribute sheet and the vaccination sheet.

The country sheet arrives as text cells with decimal commas and padded names;
:func:`clean_country_sheet` turns it into the ``countries`` dimension that every
report joins to. The vaccination sheet is kept as sent, except that its text dates
become dates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekline.functions.numbers import parse_decimal_comma, parse_whole
from weekline.functions.text import strip_unicode
from weekline.operators.columns import normalize_columns

# Columns of the countries table, in order.
COUNTRY_COLUMNS = [
    "country",
    "region",
    "population",
    "area_sq_mi",
    "pop_density_per_sq_mi",
    "coastline_coastarea_ratio",
    "net_migration",
    "infant_mortality_per_1000_births",
    "gdp__per_capita",
    "literacy",
    "phones_per_1000",
    "arable",
    "crops",
    "other",
    "climate",
    "birthrate",
    "deathrate",
    "agriculture",
    "industry",
    "service",
]
# Columns kept as text: the key, the region and the climate code ('NA', '1,5', ...).
COUNTRY_TEXT_COLUMNS = ("country", "region", "climate")
# Columns holding whole numbers.
COUNTRY_WHOLE_COLUMNS = ("population", "area_sq_mi")
# Every other column uses a comma as its decimal point.
COUNTRY_DECIMAL_COLUMNS = tuple(
    c for c in COUNTRY_COLUMNS if c not in COUNTRY_TEXT_COLUMNS + COUNTRY_WHOLE_COLUMNS
)

VACCINATION_COLUMNS = [
    "iso_code",
    "continent",
    "location",
    "date",
    "total_vaccinations",
    "people_vaccinated",
    "people_fully_vaccinated",
    "total_boosters",
    "daily_vaccinations",
    "population",
]
VACCINATION_KEY = ["iso_code", "location", "date"]


def clean_country_sheet(sheet: DataFrame, lenient: bool = True, collapse: bool = True) -> DataFrame:
    """Country sheet to the ``countries`` dimension.

    Headers are normalised, country and region stripped of Unicode white space
    (case kept), whole-number and decimal-comma cells read as numbers, climate kept
    as text, and identical rows collapsed. ``lenient=False`` raises on a cell that
    cannot be read instead of giving null.
    """
    df = normalize_columns(sheet)
    exprs = []
    for c in COUNTRY_COLUMNS:
        if c in ("country", "region"):
            exprs.append(strip_unicode(c).alias(c))
        elif c == "climate":
            exprs.append(F.col(c).cast("string").alias(c))
        elif c in COUNTRY_WHOLE_COLUMNS:
            exprs.append(parse_whole(c, lenient).alias(c))
        else:
            exprs.append(parse_decimal_comma(c, lenient).alias(c))
    out = df.select(*exprs)
    return out.distinct() if collapse else out


def unreadable_sheet_cells(sheet: DataFrame) -> dict[str, int]:
    """Per numeric column, the cells holding text that does not read as a number.

    Counted explicitly, so the check holds whether or not casts raise (ANSI mode).
    """
    df = normalize_columns(sheet)
    numeric = [c for c in COUNTRY_COLUMNS if c not in COUNTRY_TEXT_COLUMNS and c in df.columns]
    counts = df.agg(
        *[
            F.count_if(
                F.col(c).isNotNull()
                & (parse_whole(c, True) if c in COUNTRY_WHOLE_COLUMNS else parse_decimal_comma(c, True)).isNull()
            ).alias(c)
            for c in numeric
        ]
    ).first()
    return {c: counts[c] for c in numeric if counts[c]}


def unreadable_dates(sheet: DataFrame) -> int:
    """Rows whose date text is present but not a ``YYYY-MM-DD`` date."""
    bad = F.col("date").isNotNull() & F.try_to_date(F.col("date"), "yyyy-MM-dd").isNull()
    return sheet.agg(F.count_if(bad)).first()[0]


def country_keys(sheet: DataFrame) -> DataFrame:
    """Distinct clean country names of the sheet, for semi- and anti-joins."""
    return sheet.select(strip_unicode("country").alias("country")).distinct()


def read_vaccinations(sheet: DataFrame, strict: bool = False) -> DataFrame:
    """Vaccination sheet with ``date`` read from ``YYYY-MM-DD`` text as a date.

    ``strict=True`` raises on a date that cannot be read; otherwise it is null.
    """
    parse = F.to_date if strict else F.try_to_date
    return sheet.withColumn("date", parse(F.col("date"), "yyyy-MM-dd"))
