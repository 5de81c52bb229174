"""Helpers for 64-bit bitsets."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit


def single_bit(number: Column) -> Column:
    """Return a 64-bit mask with one bit set, at the position given by the lowest six bits of ``number``."""
    return call_function(
        "shiftleft", lit(1).cast("long"), number.bitwiseAND(63).cast("int")
    )
