"""Format numbers following JSON conventions: `23`, not `23.0` or `2.3E1`."""

from __future__ import annotations

from pyspark.sql.types import DecimalType, DoubleType, FloatType, NumericType

from tablecontext.functions.sql import Step, as_string

FLOATING_TYPES = (FloatType, DoubleType)
# An arbitrary-precision number that sorts numerically and preserves its original text for output.
SERIALIZED_NUMBER_SCHEMA = "struct<_rough:double,_exact:decimal(38,9),_written:string>"

# Below this magnitude, integral doubles need all their digits. At or above it, all are integral.
_EXACT_INTEGER_LIMIT = f"{2**53}D"


def number_format_steps(data_type: NumericType) -> list[Step]:
    """Return steps that format integers as digits, decimals at scale and floats in shortest form.

    Floats follow ECMAScript, which uses scientific notation only below 1e-6 and at or above 1e21.
    """
    if isinstance(data_type, DoubleType):
        return [_format_double, _expand_small_exponent]
    if isinstance(data_type, FloatType):
        # Casting directly to double would turn 0.1 into 0.10000000149011612.
        return [
            "CAST(CAST({} AS string) AS double)".format,
            *number_format_steps(DoubleType()),
        ]
    if isinstance(data_type, DecimalType) and data_type.scale > 6:
        # With ANSI mode off, a cast uses scientific notation for small values at this scale.
        return [lambda value: f"format_number({value}, '0.{'0' * data_type.scale}')"]
    return [as_string]


def parse_serialized_number(text: str) -> str:
    """Parse text into a `SERIALIZED_NUMBER_SCHEMA` struct, or null if it is not numeric."""
    is_number = rf"{text} RLIKE r'\A(?:NaN|-?Infinity|[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\z'"
    fields = f"try_cast({text} AS double), try_cast({text} AS decimal(38, 9)), {text}"
    return (
        f"IF({is_number}, CAST(struct({fields}) AS {SERIALIZED_NUMBER_SCHEMA}), NULL)"
    )


def is_finite(value: str) -> str:
    """Check that a value is neither infinite nor NaN. Spark orders NaN above infinity."""
    return f"(abs({value}) < CAST('Infinity' AS double))"


def _format_double(value: str) -> str:
    magnitude = f"abs({value})"
    return rf"""CASE
        WHEN {magnitude} < {_EXACT_INTEGER_LIMIT} AND {value} = rint({value})
            THEN CAST(CAST({value} AS bigint) AS string)
        WHEN {magnitude} >= 1e-3 AND {magnitude} < 1e7 OR NOT {is_finite(value)} THEN CAST({value} AS string)
        WHEN {magnitude} >= 1e-6 AND {magnitude} < {_EXACT_INTEGER_LIMIT}
            THEN trim(TRAILING '0' FROM format_string('%.22f', {value}))
        WHEN {magnitude} >= {_EXACT_INTEGER_LIMIT} AND {magnitude} < 9.2233e18 THEN {_format_shortest_integer(value)}
        WHEN {value} IS NOT NULL
            THEN regexp_replace({_format_shortest_scientific(value)}, r'\.?0*e(.)0?', 'e$1') END"""


def _expand_small_exponent(text: str) -> str:
    below_1e21 = rf"contains({text}, 'e+') AND {text} RLIKE r'\+(1\d|20)\z'"
    return f"IF({below_1e21}, CAST(CAST({text} AS decimal(21, 0)) AS string), {text})"


def _format_shortest_integer(value: str) -> str:
    """Format a double in `bigint` range with the fewest significant digits that round-trip."""
    as_bigint = f"CAST({value} AS bigint)"
    when_clauses = " ".join(
        f"WHEN CAST(bround({as_bigint}, -{zeros}) AS double) THEN bround({as_bigint}, -{zeros})"
        for zeros in (4, 3, 2, 1)
    )
    return as_string(f"CASE {value} {when_clauses} ELSE {as_bigint} END")


def _format_shortest_scientific(value: str) -> str:
    """Format in scientific notation with 15, 16 or 17 digits, whichever round-trips first.

    Before Java 19, a cast may emit more digits than needed: 2e23 becomes 1.9999999999999998E23.
    Subnormal doubles are 5e-324 apart, so they start at a lower precision. At a power of two, the
    gap to the next double is twice the gap to the previous one, so 16 digits may round-trip only
    when rounded up.
    """
    min_precision = f"least(floor(log10(abs({value}))) + 323, 14)"
    shorter, longer = (
        f"format_string('%.' || greatest({min_precision} + {extra_digits}, 0) || 'e', {value})"
        for extra_digits in (0, 1)
    )
    sixteen_digits = f"format_string('%.15e', {value})"
    incremented_digit = f"translate(substr(ltrim('-', {sixteen_digits}), 17, 1), '012345678', '123456789')"
    rounded_up = rf"regexp_replace({sixteen_digits}, r'(?<=\d{{14}})\d(?=e)', {incremented_digit})"
    when_clauses = " ".join(
        f"WHEN CAST({candidate} AS double) THEN {candidate}"
        for candidate in (shorter, longer, rounded_up)
    )
    return f"CASE {value} {when_clauses} ELSE format_string('%.16e', {value}) END"
