"""Number handling shared by the weather jobs.

Sensor lines carry numbers as free text. The feed's producers are JVM
services, so a field counts as a number exactly when ``Double.parseDouble``
would accept it; everything else (``inf``, ``65%``, an empty field) is not a
number. Means are published rounded half up to one decimal, and they must be
free of summation error whatever order a distributed sum adds the rows in, so
sums are carried as decimals and only turned into doubles at the end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The grammar of Java's Double.valueOf, as documented for that method: blanks
# (any char up to U+0020) around an optional sign and then NaN, Infinity, a
# decimal with optional point and exponent, or a hexadecimal float, followed
# by an optional f, F, d or D suffix.
JAVA_DOUBLE_PATTERN = (
    r"^[\x00-\x20]*[+-]?("
    r"NaN|Infinity|"
    r"(("
    r"([0-9]+\.?[0-9]*([eE][+-]?[0-9]+)?)|"
    r"(\.[0-9]+([eE][+-]?[0-9]+)?)|"
    r"(((0[xX][0-9a-fA-F]+\.?)|(0[xX][0-9a-fA-F]*\.[0-9a-fA-F]+))[pP][+-]?[0-9]+)"
    r")[fFdD]?)"
    r")[\x00-\x20]*$"
)

_EDGE_BLANKS = r"^[\x00-\x20]+|[\x00-\x20]+$"

# Scales of the exact sums: temperatures are already rounded to tenths, and
# humidity keeps up to eighteen decimals of its shortest text.
TEMP_SCALE = 1
HUMIDITY_SCALE = 18


def parse_number(text: Column) -> Column:
    """Double value of ``text`` when it is a number in the JVM's sense, else null."""
    trimmed = F.regexp_replace(text, _EDGE_BLANKS, "")
    return F.when(text.rlike(JAVA_DOUBLE_PATTERN), trimmed.try_cast("double"))


def to_fahrenheit(celsius: Column) -> Column:
    """Celsius to Fahrenheit in double arithmetic, rounded half up to tenths.

    ``round`` on a double rounds the shortest decimal text of the value, which
    is what the JVM's ``%.1f`` does; infinities and NaN pass through.
    """
    return F.round(celsius * 9.0 / 5.0 + 32.0, 1)


def exact_sum_aggs(value: Column, include: Column, scale: int, prefix: str) -> list[Column]:
    """Aggregates that together give an exact sum of ``value`` over rows where ``include``.

    The finite values that fit a decimal are summed as decimals, so the total
    does not depend on the order rows are added in. Infinities and NaN are
    counted apart and the plain double sum is kept for values too large for a
    decimal. ``exact_sum_double``, ``exact_mean_double`` and ``exact_mean_text``
    read these back.
    """
    dec = value.try_cast(f"decimal(38,{scale})")
    finite = include & ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))
    return [
        F.try_sum(F.when(finite, dec)).alias(f"{prefix}_dec"),
        F.count(F.when(finite & dec.isNull(), 1)).alias(f"{prefix}_wide"),
        F.count(F.when(include & (value == F.lit(float("inf"))), 1)).alias(f"{prefix}_pinf"),
        F.count(F.when(include & (value == F.lit(float("-inf"))), 1)).alias(f"{prefix}_ninf"),
        F.count(F.when(include & F.isnan(value), 1)).alias(f"{prefix}_nan"),
        F.sum(F.when(include, value)).alias(f"{prefix}_dbl"),
    ]


def _special(prefix: str) -> Column:
    """The IEEE result forced by infinities or NaN among the summed values, else null."""
    pinf, ninf, nan = (F.col(f"{prefix}_{k}") for k in ("pinf", "ninf", "nan"))
    return (
        F.when((nan > 0) | ((pinf > 0) & (ninf > 0)), F.lit(float("nan")))
        .when(pinf > 0, F.lit(float("inf")))
        .when(ninf > 0, F.lit(float("-inf")))
    )


def _inexact(prefix: str) -> Column:
    """True when the decimal sum cannot be trusted (a value or the total overflowed it)."""
    dec = F.col(f"{prefix}_dec")
    has_finite = F.col(f"{prefix}_dbl").isNotNull()
    return (F.col(f"{prefix}_wide") > 0) | (dec.isNull() & has_finite)


def exact_sum_double(prefix: str, n: Column) -> Column:
    """The sum as a double: 0.0 for no rows, IEEE rules for infinities and NaN."""
    dec = F.col(f"{prefix}_dec")
    return (
        F.when(n == 0, F.lit(0.0))
        .when(_special(prefix).isNotNull(), _special(prefix))
        .when(_inexact(prefix), F.col(f"{prefix}_dbl"))
        .otherwise(F.coalesce(dec.cast("double"), F.lit(0.0)))
    )


def exact_mean_double(prefix: str, n: Column) -> Column:
    """The mean as a double, null when there are no rows."""
    dec = F.coalesce(F.col(f"{prefix}_dec"), F.lit(0))
    return (
        F.when(n == 0, F.lit(None).cast("double"))
        .when(_special(prefix).isNotNull(), _special(prefix))
        .when(_inexact(prefix), F.col(f"{prefix}_dbl") / n)
        .otherwise(dec.cast("double") / n)
    )


def _round_half_up_ratio(total: Column, n: Column) -> Column:
    """``total / n`` rounded half up (away from zero at .05) to one decimal, exactly.

    Decimal division keeps a limited scale, so the first guess can land one
    step off when the true ratio sits just below a rounding boundary. The
    guess is checked against the boundaries with exact multiplications and
    moved by one tenth when needed.
    """
    nd = n.cast("decimal(20,0)")
    guess = F.round(total / nd, 1).cast("decimal(36,1)")
    half = F.lit(0.05).cast("decimal(3,2)")
    # Narrow bounds: compared with a wide decimal they would cost the total its last digits.
    lo = ((guess - half) * nd).try_cast("decimal(20,2)")
    hi = ((guess + half) * nd).try_cast("decimal(20,2)")
    step = F.lit(0.1).cast("decimal(2,1)")
    positive = total >= 0
    return (
        F.when(positive & (total >= hi), guess + step)
        .when(positive & (total < lo), guess - step)
        .when(~positive & (total > hi), guess + step)
        .when(~positive & (total <= lo), guess - step)
        .otherwise(guess)
        .cast("decimal(36,1)")
    )


def exact_mean_text(prefix: str, n: Column) -> Column:
    """The mean rounded half up to one decimal as text with a point.

    Infinities and NaN are spelt as the JVM prints them. Null when there
    are no rows.
    """
    special = _special(prefix)
    special_text = (
        F.when(F.isnan(special), F.lit("NaN"))
        .when(special > 0, F.lit("Infinity"))
        .otherwise(F.lit("-Infinity"))
    )
    dec = F.coalesce(F.col(f"{prefix}_dec"), F.lit(0))
    rounded = _round_half_up_ratio(dec, n)
    wide = F.round(F.col(f"{prefix}_dbl") / n, 1)
    # A small negative mean rounds to zero but keeps its sign, as "%.1f" prints it.
    signed = F.when((dec < 0) & (rounded == 0), F.lit("-0.0")).otherwise(rounded.cast("string"))
    return (
        F.when(n == 0, F.lit(None).cast("string"))
        .when(special.isNotNull(), special_text)
        .when(_inexact(prefix), F.format_string("%.1f", wide))
        .otherwise(signed)
    )
