"""Amount parsing and exact fixed-point formatting as JVM-side column expressions.

Parsing accepts only plain finite decimal numbers: an optional sign, ASCII
digits with at most one point (at least one digit), and an optional exponent.
Spark's own cast also takes ``1d``, ``0x1p3``, ``nan`` or ``inf``, so the text
is checked against a pattern first and infinite results are dropped.

Formatting writes the exact binary value of a double rounded to nearest with
halves to even, with every integer digit written out; an amount that overflowed
in a conversion prints as ``inf``, ``-inf`` or ``nan``, as Python's ``'%.2f'`` does.  ``format_number`` does
that for moderate magnitudes; larger values go through the exact decimal
expansion of the double, obtained JVM-side, so no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from officeflow.functions.text import strip_ws

NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Below this magnitude format_number's rounding of the double is exact for up
# to three decimals; from it up to _DECIMAL_LIMIT the exact expansion is rounded
# as a decimal; above that every double is an integer and is written digit by digit.
_DIRECT_LIMIT = 1e9
_DECIMAL_LIMIT = 1e17


def _as_col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_amount(text: Column | str) -> Column:
    """The double nearest the stripped text, or NULL when it is not a plain finite number.

    A single expression for one-off use; over a table prefer :func:`with_amount`,
    which strips each value once.
    """
    stripped = strip_ws(text)
    value = F.when(stripped.rlike(NUMBER_PATTERN), stripped.try_cast("double"))
    return F.when(F.abs(value) < F.lit(float("inf")), value)


def with_amount(df: DataFrame, text: str, out: str) -> DataFrame:
    """Add ``out``: :func:`parse_amount` of column ``text``, computed in three projections.

    The stripped text and the raw cast each feed two later expressions; as
    separate projections they are evaluated once per row instead of being
    repeated inside the conditional expressions.
    """
    s, raw = f"_{out}_stripped", f"_{out}_raw"
    return (df.withColumn(s, strip_ws(F.col(text)))
            .withColumn(raw, F.when(F.col(s).rlike(NUMBER_PATTERN), F.col(s).try_cast("double")))
            .withColumn(out, F.when(F.abs(F.col(raw)) < F.lit(float("inf")), F.col(raw)))
            .drop(s, raw))


def exact_decimal_text(x: Column) -> Column:
    """The exact decimal expansion of a double as text (JVM BigDecimal, no rounding)."""
    return F.call_function("reflect", F.lit("scala.math.BigDecimal"), F.lit("exact"), x)


def _fixed_grouped_commas(x: Column, digits: int) -> Column:
    """Fixed-point text with ``digits`` decimals and comma-grouped integer digits."""
    ax = F.abs(x)
    exact = exact_decimal_text(x)
    as_decimal = F.bround(exact.try_cast("decimal(38,20)"), digits)
    # Grouped from the right: looking for the end at every digit takes the square of their number.
    big_int = F.reverse(F.regexp_replace(F.reverse(exact), r"(\d{3})(?=\d)", "$1,"))
    if digits:
        big_int = F.concat(big_int, F.lit("." + "0" * digits))
    inf = F.lit(float("inf"))
    return (
        F.when(x.isNull(), F.lit(None).cast("string"))
        .when(F.isnan(x), F.lit("nan"))
        .when(x == inf, F.lit("inf"))
        .when(x == -inf, F.lit("-inf"))
        .when(ax < F.lit(_DIRECT_LIMIT), F.format_number(x, digits))
        .when(ax < F.lit(_DECIMAL_LIMIT), F.format_number(as_decimal, digits))
        .otherwise(big_int)
    )


def fixed_plain(x: Column | str, digits: int = 2) -> Column:
    """``'%.{digits}f'``: exact value, halves to even, no grouping; '-0.00' keeps its sign."""
    return F.replace(_fixed_grouped_commas(_as_col(x), digits), F.lit(","), F.lit(""))


def fixed_grouped(x: Column | str, digits: int = 2) -> Column:
    """As :func:`fixed_plain` with integer digits grouped by three with a space."""
    return F.replace(_fixed_grouped_commas(_as_col(x), digits), F.lit(","), F.lit(" "))


def fixed_or_none(x: Column | str, digits: int = 2) -> Column:
    """Plain fixed-point text, or ``None`` for NULL, as the text reports print money."""
    return F.coalesce(fixed_plain(x, digits), F.lit("None"))
