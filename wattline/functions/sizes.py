"""Conversion between byte counts and human-readable sizes such as `315 MB`."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattline.functions.columns import ColumnOrName, column, case_when, bind_value
from wattline.functions.numbers import div

# Size units, each 1024 times the previous one.
UNITS = ("bytes", "kB", "MB", "GB", "TB", "PB")
UNIT_BYTES = {unit: 1024**power for power, unit in enumerate(UNITS)}

# Formatting switches to the next larger unit once the value reaches this threshold.
_NEXT_UNIT_THRESHOLD = 10240

_SIZE_PATTERN = rf"(?i)\A *([0-9]+)(?:(?:\.([0-9]+))? ({'|'.join(UNITS)}))? *\z"


def format_size(size_bytes: ColumnOrName) -> Column:
    """Format a byte count as an integer in the smallest unit that keeps it below 10240."""

    def convert_to_unit(unit: str) -> Column:
        if UNIT_BYTES[unit] == 1:
            return column(size_bytes)
        half_units = div(size_bytes, UNIT_BYTES[unit] // 2)
        return half_units - div(half_units, 2)

    def format_with_unit(unit: str) -> Column:
        return F.concat(convert_to_unit(unit).cast("string"), F.lit(f" {unit}"))

    return case_when(
        (
            convert_to_unit(unit).between(
                1 - _NEXT_UNIT_THRESHOLD, _NEXT_UNIT_THRESHOLD - 1
            ),
            format_with_unit(unit),
        )
        for unit in UNITS[:-1]
    ).otherwise(format_with_unit(UNITS[-1]))


def parse_size(text: ColumnOrName) -> Column:
    """Parse a size string into a byte count, truncating fractional bytes.

    Accepts plain digits, or a number followed by a space and a case-insensitive unit. Returns null
    for any other input and for sizes that overflow a bigint.
    """
    integer_part, fraction, unit = (
        F.regexp_extract(text, _SIZE_PATTERN, group) for group in (1, 2, 3)
    )
    exponent = F.array_position(
        F.lit([name.lower() for name in UNITS[1:]]), F.lower(unit)
    )

    def convert_to_bytes(unit_bytes: Column) -> Column:
        # Long multiplication from the least significant digit is exact for a fraction of any length.
        fraction_bytes = F.aggregate(
            F.regexp_extract_all(F.reverse(fraction), F.lit("([0-9])")),
            F.lit(0).cast("bigint"),
            lambda carry, digit: div(digit.cast("bigint") * unit_bytes + carry, 10),
        )
        return F.try_add(
            F.try_multiply(integer_part.try_cast("bigint"), unit_bytes), fraction_bytes
        )

    return bind_value(F.pow(1024, exponent).cast("bigint"), convert_to_bytes)
