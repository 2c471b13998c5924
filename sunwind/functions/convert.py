"""The one rule that turns landed text into typed measurements.

A JSON number, or a string holding a decimal number, gives that number.
Anything else (``n/a``, booleans, objects, arrays, absent values) gives
null, and so does a value outside the target type's range.  Integral
targets keep the integral part toward zero, so ``60.9`` becomes ``60``.
A bad value nulls only its own field.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal numbers with an optional exponent, the forms a JSON number takes.
DECIMAL_NUMBER = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"

_INFINITY = float("inf")


def _numeric_text(text: Column) -> Column:
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(DECIMAL_NUMBER), trimmed)


def to_double(text: Column) -> Column:
    """Text to DOUBLE; null for non-numbers and for values beyond the range."""
    value = _numeric_text(text).try_cast("double")
    return F.when(F.abs(value) != F.lit(_INFINITY), value)


def _whole_of_exponent(number: Column) -> Column:
    """The integral part of a number with an exponent, by moving the decimal point in its digits.

    Null above 19 digits, more than any integral type holds.
    """
    power = F.regexp_extract(number, "[eE][+]?(-?[0-9]+)$", 1)
    shift = F.coalesce(power.try_cast("int"), F.when(power.startswith("-"), -(10**6)).otherwise(10**6))
    whole, part = (F.regexp_extract(number, "^[+-]?([0-9]*)[.]?([0-9]*)", i) for i in (1, 2))
    digits = F.ltrim(F.concat(whole, part), F.lit("0"))
    point = shift + F.length(digits) - F.length(part)
    text = F.when((digits == "") | (point <= 0), "0").when(point <= 19, F.rpad(F.substr(digits, F.lit(1), point), point, F.lit("0")))
    return F.concat(F.when(number.startswith("-"), "-").otherwise(""), text)


def to_integral(text: Column, target: str) -> Column:
    """Text to an integral type, truncating toward zero; null when out of range."""
    number = F.trim(text)
    whole = F.regexp_replace(number, r"[.].*$", "")
    plain = F.when(whole.rlike("[0-9]"), whole).otherwise("0").try_cast(target)
    # One check guards both forms: repeated for each use of the number, it would outgrow what the JVM compiles.
    typed = F.when(number.rlike("[eE]"), _whole_of_exponent(number).try_cast(target)).otherwise(plain)
    return F.when(number.rlike(DECIMAL_NUMBER), typed)


def to_long(text: Column) -> Column:
    return to_integral(text, "bigint")


def to_int(text: Column) -> Column:
    return to_integral(text, "int")


# Target converter of each measurement column.
CONVERTERS = {
    "dt": to_long,
    "lat": to_double,
    "lon": to_double,
    "temp": to_double,
    "humidity": to_int,
    "wind_speed": to_double,
    "clouds": to_int,
}
