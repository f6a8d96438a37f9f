"""Column expressions for rates, percent text, labels and severities.

All are built from Spark's own SQL functions, so they stay inside
whole-stage code generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickflow.model import SEVERITY_HIGH, SEVERITY_MEDIUM

ARROW = " → "


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_rate(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator / denominator as a double, 0.0 when the denominator is 0."""
    n, d = _col(numerator), _col(denominator)
    return F.when(d != 0, n.cast("double") / d.cast("double")).when(d.isNotNull(), F.lit(0.0))


def percent(rate: Column | str) -> Column:
    """A rate as percent text with one decimal, e.g. 0.377 -> '37.7%'.

    ``format_number`` rounds the exact binary value half to even and keeps
    the sign of a negative that rounds to zero ('-0.0%').
    """
    return F.concat(F.call_function("format_number", _col(rate) * 100, F.lit("0.0")), F.lit("%"))


def grouped_count(n: Column | str) -> Column:
    """An integer with a comma every three digits, e.g. 1234 -> '1,234'."""
    return F.format_number(_col(n), 0)


def dollars(amount: Column | str) -> Column:
    """A money amount as '$1,234.50'."""
    return F.concat(F.lit("$"), F.format_number(_col(amount), 2))


def severity(
    rate: Column | str, high: float = SEVERITY_HIGH, medium: float = SEVERITY_MEDIUM
) -> Column:
    """High strictly above ``high``, Medium strictly above ``medium``, else Low."""
    r = _col(rate)
    return (
        F.when(r > F.lit(high), F.lit("High"))
        .when(r > F.lit(medium), F.lit("Medium"))
        .otherwise(F.lit("Low"))
    )


def transition_label(a: Column | str, b: Column | str) -> Column:
    """Two stage labels joined by a spaced right arrow."""
    return F.concat(_col(a), F.lit(ARROW), _col(b))


def device_label(c: Column | str) -> Column:
    """First character upper-cased, the rest lower-cased ('smart TV' -> 'Smart tv')."""
    c = _col(c)
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, 1 << 30)))


def source_label(c: Column | str) -> Column:
    """Underscores become spaces; each run of letters is capitalised.

    'paid_search' -> 'Paid Search', 'e-mail' -> 'E-Mail', 'web2app_ads' ->
    'Web2App Ads'.  Other characters, trailing spaces included, stay.
    """
    spaced = F.replace(_col(c), F.lit("_"), F.lit(" "))
    runs = F.regexp_extract_all(spaced, F.lit(r"(\p{L}+|\P{L}+)"), 1)
    capitalised = F.transform(
        runs,
        lambda x: F.concat(F.upper(F.substring(x, 1, 1)), F.lower(F.substring(x, 2, 1 << 30))),
    )
    return F.when(_col(c).isNotNull(), F.array_join(capitalised, ""))


def parse_percent(c: Column | str) -> Column:
    """Percent text back to a rate: '37.7%' -> 0.377; 'N/A' and junk -> NULL.

    Surrounding spaces and one trailing '%' are removed, and the number is
    divided by 100; text that is already a bare number is divided too.
    """
    number = F.trim(F.regexp_replace(F.trim(_col(c)), r"%$", ""))
    plain = number.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$")  # a cast alone also takes '40d' and 'NaN'
    return F.when(plain, number.try_cast("double")) / F.lit(100.0)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """end - start in seconds, microseconds as the fraction, free of any time zone."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)) / F.lit(1_000_000.0)
