"""Parsing of numbers sent as text, and Python-style printing of doubles."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultcast.functions.text import strip_text

# A decimal number: optional sign, digits with an optional point (or a point
# followed by digits), optional exponent.  Infinity is spelled inf or infinity.
FINITE_DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INFINITY_PATTERN = r"(?i)^[+-]?(inf|infinity)$"


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_decimal_text(col: Column | str) -> Column:
    """True when the stripped text is a decimal number (infinity allowed)."""
    text = strip_text(_col(col))
    return text.rlike(FINITE_DECIMAL_PATTERN) | text.rlike(INFINITY_PATTERN)


def decimal_or_zero(col: Column | str) -> Column:
    """Measure value: the stripped text read as a double, else 0.0.

    Missing text, words, thousands separators and ``NaN`` all give 0.0;
    negative values are kept.
    """
    text = strip_text(_col(col))
    return F.when(is_decimal_text(col), text.try_cast("double")).otherwise(F.lit(0.0))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once, however often ``body`` names it."""
    return F.get(F.transform(F.array(value), lambda v: body(v)), 0)


def whole_number(col: Column | str, low: int = -2147483648, high: int = 2147483647) -> Column:
    """Integer value of a whole-number text such as ``2021`` or ``2021.0``.

    Null when the text is missing, not a finite decimal, fractional or outside
    ``[low, high]``.  Plain digits, which nearly all texts are, take a short way,
    as filters on the result work it out for every row.
    """
    plain = _col(col).try_cast("int")
    text = strip_text(_col(col))
    value = _let(
        F.when(text.rlike(FINITE_DECIMAL_PATTERN), text.try_cast("double")),
        lambda v: F.when((v == F.floor(v)) & v.between(low, high), v.cast("int")),
    )
    return F.when(_col(col).rlike(r"^[0-9]{1,9}\z"), F.when(plain.between(low, high), plain)).otherwise(value)


def with_python_float_text(df: DataFrame, source: str, target: str) -> DataFrame:
    """Add ``target``: the text of double column ``source`` as Python prints it."""
    return with_python_float_texts(df, {source: target})


def with_python_float_texts(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Add, per ``source: target``, the text of a double as Python prints it.

    Spark prints doubles the way Java does (``1.0E7``, ``1.0E-4``); Python
    prints the shortest round-trip digits in positional form when the decimal
    exponent lies in [-4, 16) and otherwise in exponent form (``1e-05``,
    ``1e+16``).  For plain Java text with fewer than 16 digits and no stray
    trailing zero (nearly every measure) the two agree and Java's text is
    used as is.  Other values are laid out again from their digits; Java 17
    sometimes prints more digits than the shortest text that reads back as
    the same double, so for long digit strings the shortest correctly rounded
    form is searched explicitly.  ``NaN`` prints as ``nan`` and infinities as
    ``inf`` / ``-inf``.

    Only those rare values pay for that.
    """
    javas = {f"_{target}_java": F.col(source).cast("string") for source, target in columns.items()}
    texts = {target: _python_text(F.col(source), F.col(f"_{target}_java")) for source, target in columns.items()}
    return df.withColumns(javas).withColumns(texts).drop(*javas)


def _python_text(x: Column, java: Column) -> Column:
    """The text of the double ``x``, which Java prints as ``java``."""
    same = ~java.contains("E") & (F.length(java) < 17) & (java.endswith(".0") | ~java.endswith("0"))
    return (
        F.when(x.isNull(), F.lit(None).cast("string"))
        .when(F.isnan(x), F.lit("nan"))
        .when(x == float("inf"), F.lit("inf"))
        .when(x == float("-inf"), F.lit("-inf"))
        .when(same, java)
        .otherwise(
            F.concat(
                F.when(java.startswith("-"), F.lit("-")).otherwise(F.lit("")),
                _let(_java_digits(F.regexp_replace(java, "^-", "")), lambda found: _let(_shortest(x, found), _laid_out)),
            )
        )
    )


def _java_digits(body: Column) -> Column:
    """Significant digits of a text without sign, and the decimal exponent of the first one."""

    def trimmed(parts: Column) -> Column:
        no_lead = F.regexp_replace(parts["all"], "^0+", "")
        return F.struct(
            F.regexp_replace(no_lead, "0+$", "").alias("digits"),
            (parts["point"] - (F.length(parts["all"]) - F.length(no_lead))).alias("point"),
        )

    mantissa = F.get(F.split(body, "E"), 0)
    int_part = F.get(F.split(mantissa, r"\."), 0)
    frac_part = F.coalesce(F.get(F.split(mantissa, r"\."), 1), F.lit(""))
    exp10 = F.coalesce(F.get(F.split(body, "E"), 1).cast("int"), F.lit(0))
    return _let(
        F.struct(F.concat(int_part, frac_part).alias("all"), (exp10 + F.length(int_part) - 1).alias("point")), trimmed
    )


def _shortest(x: Column, found: Column) -> Column:
    """``found``, or if it has many digits the fewest that read back as ``x``."""
    search = F.when(F.length(found["digits"]) < 16, F.lit(None).cast("string"))
    for precision in range(1, 18):
        candidate = F.format_string(f"%.{precision - 1}e", x)
        search = search.when(candidate.try_cast("double") == x, candidate)

    def parted(short: Column) -> Column:
        mantissa = F.regexp_replace(F.get(F.split(short, "e"), 0), r"[-.]", "")
        return F.when(
            short.isNotNull(),
            F.struct(
                F.regexp_replace(mantissa, "0+$", "").alias("digits"),
                F.get(F.split(short, "e"), 1).cast("int").alias("point"),
            ),
        ).otherwise(found)

    return _let(search, parted)


def _laid_out(number: Column) -> Column:
    digits, point = number["digits"], number["point"]
    n = F.length(digits)
    positional_big = F.concat(
        F.rpad(F.substring(digits, F.lit(1), point + 1), point + 1, "0"),
        F.lit("."),
        F.when(n > point + 1, F.substring(digits, point + 2, F.lit(1 << 30))).otherwise(F.lit("0")),
    )
    positional_small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -point - 1), digits)
    scientific = F.concat(
        F.substring(digits, 1, 1),
        F.when(n > 1, F.concat(F.lit("."), F.substring(digits, F.lit(2), F.lit(1 << 30)))).otherwise(F.lit("")),
        F.lit("e"),
        F.when(point < 0, F.lit("-")).otherwise(F.lit("+")),
        F.when(F.abs(point) < 10, F.lit("0")).otherwise(F.lit("")),
        F.abs(point).cast("string"),
    )
    return (
        F.when(digits == "", F.lit("0.0"))
        .when(point >= 16, scientific)
        .when(point >= 0, positional_big)
        .when(point >= -4, positional_small)
        .otherwise(scientific)
    )


def exact_sums(columns: dict[str, Column]) -> dict[str, Column]:
    """Aggregates for ``summed``: the sum of each column as a decimal part and what that leaves over.

    Sums of doubles drift when values are added and taken away again. Their decimal parts don't: they are
    exact up to twelve digits after the point. Huge numbers and further digits are summed as doubles.
    """
    parts = {}
    for name, value in columns.items():
        decimal = F.when(F.abs(value) < 1e15, value).cast("decimal(38, 12)")
        parts[f"{name}_decimal"] = F.sum(F.coalesce(decimal, F.lit(0)).cast("decimal(38, 12)"))
        parts[f"{name}_rest"] = F.sum(value - F.coalesce(decimal.cast("double"), F.lit(0.0)))
    return parts


def summed(name: str) -> Column:
    """The sum whose parts ``exact_sums`` made."""
    return F.col(f"{name}_decimal").cast("double") + F.col(f"{name}_rest")
