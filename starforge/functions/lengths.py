"""Text length of a value as it would be printed, for field profiles.

Strings count their Unicode code points as stored.  Integers count their
plain decimal digits.  Doubles count the shortest round-trip decimal in plain
notation with at least one fraction digit, so ``300.5`` has 5 characters and
``1708356026809.0`` has 15 -- Spark prints the latter as ``1.708356026809E12``,
so the scientific form is re-expanded arithmetically.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType, DataType, DecimalType, DoubleType, FloatType, IntegerType, LongType, ShortType, StringType,
)


def _double_length(d: Column) -> Column:
    text = d.cast("string")
    sign = F.when(d < 0, 1).otherwise(0)
    unsigned = F.regexp_replace(text, "^-", "")
    mantissa = F.substring_index(unsigned, "E", 1)
    exponent = F.substring_index(unsigned, "E", -1).try_cast("int")
    digits = F.regexp_replace(F.regexp_replace(mantissa, r"\.", ""), "0+$", "")
    n = F.greatest(F.length(digits), F.lit(1))
    expanded = (F.when(exponent >= n - 1, exponent + 3)
                .when(exponent >= 0, n + 1)
                .otherwise(n + 1 - exponent))
    return F.when(unsigned.contains("E"), expanded + sign).otherwise(F.length(text))


def text_length(c: Column | str, data_type: DataType) -> Column:
    """Printed length of ``c`` given its Spark type."""
    col = F.col(c) if isinstance(c, str) else c
    if isinstance(data_type, StringType):
        return F.char_length(col)
    if isinstance(data_type, (ByteType, ShortType, IntegerType, LongType, DecimalType)):
        return F.length(col.cast("string"))
    if isinstance(data_type, (DoubleType, FloatType)):
        return _double_length(col.cast("double"))
    return F.length(col.cast("string"))
