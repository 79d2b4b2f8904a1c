"""Scalar Column functions.

All of them are built from native Spark expressions, so they run inside
whole-stage code generation and never leave the JVM.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from .. import config

_INF = float("inf")


def finite_or_null(c: Column) -> Column:
    """The value when it is a finite number, else null (NaN and ±infinity)."""
    return F.when(~F.isnan(c) & (F.abs(c) < F.lit(_INF)), c)


def ndvi(nir: Column, red: Column) -> Column:
    """(NIR - red) / (NIR + red); null unless both are >= 0 with a positive sum."""
    nir, red = finite_or_null(nir), finite_or_null(red)
    return F.when((nir >= 0) & (red >= 0) & ((nir + red) > 0), (nir - red) / (nir + red))


def kelvin_to_celsius(t: Column) -> Column:
    return finite_or_null(t) - F.lit(273.15)


def metres_to_mm(p: Column) -> Column:
    return finite_or_null(p) * F.lit(1000.0)


def rvi(vv: Column, vh: Column) -> Column:
    """Radar vegetation index 4*VH/(VV+VH) on decibel values; null on a zero sum."""
    den = vv + vh
    return F.when(den != 0, F.lit(4.0) * vh / den)


def gdd(t: Column, base: float = config.GDD_BASE, cap: float = config.GDD_CAP) -> Column:
    """Growing degree days of one daily mean temperature; null stays null."""
    return F.when(t.isNotNull(), F.least(F.greatest(t, F.lit(base)), F.lit(cap)) - F.lit(base))


DECIMAL_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def clean_number_text(text: Column) -> Column:
    """Remove every comma and the surrounding white space."""
    return F.regexp_replace(F.regexp_replace(text, ",", ""), r"^\s+|\s+$", "")


def parse_number(text: Column) -> Column:
    """A plain decimal number after removing commas and surrounding space, else null."""
    cleaned = clean_number_text(text)
    return F.when(cleaned.rlike(DECIMAL_NUMBER), cleaned.try_cast("double"))


def shortest_text(x: Column) -> Column:
    """Shortest round-trip decimal text of a double, never in exponent form.

    Values from 1e-3 to 1e7 print with the JVM's shortest representation;
    others are printed through an exact decimal and trimmed.
    """
    plain = F.regexp_replace(
        F.regexp_replace(x.cast("decimal(38,18)").cast("string"), "0+$", ""), r"\.$", ".0"
    )
    ax = F.abs(x)
    return F.when(x.isNull(), None).when(
        (x == 0) | ((ax >= 1e-3) & (ax < 1e7)), x.cast("string")
    ).otherwise(plain)


def location_key(lon: Column, lat: Column) -> Column:
    """Location label 'lon_lat', both in shortest decimal form, e.g. -100.6_41.15."""
    return F.concat(shortest_text(lon), F.lit("_"), shortest_text(lat))


def year_loc_label(year: Column, location: Column) -> Column:
    """Chart label: year, then the first five characters of the location, e.g. 2016 (-100.)."""
    return F.concat(year.cast("string"), F.lit(" ("), F.substring(location, 1, 5), F.lit(")"))


def round_half_even(x: Column, digits: int) -> Column:
    """Scale by 10**digits, round half to even on that double, scale back."""
    scale = float(10 ** digits)
    return F.rint(x * F.lit(scale)) / F.lit(scale)


def display_text(x: Column, digits: int, missing: str = config.NO_DATA) -> Column:
    """Rounded value as shortest text; the missing marker for null, NaN or infinity."""
    v = finite_or_null(x)
    return F.coalesce(shortest_text(round_half_even(v, digits)), F.lit(missing))


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def in_span(date: Column, start=config.SPAN_START, end=config.SPAN_END) -> Column:
    """start <= date < end; the end is exclusive."""
    return (date >= F.lit(start)) & (date < F.lit(end))
