"""Bitsets of the integers 0 to 63, stored as a long. ``bit_or`` builds one with a plain hash aggregation."""

from pyspark.sql import Column
from pyspark.sql.functions import bit_count, call_function, lit, when


def single(position: Column) -> Column:
    """Return a bitset with only the bit at ``position`` set."""
    return call_function("shiftleft", lit(1).cast("long"), position)


def count_bits_below(bitset: Column, position: Column) -> Column:
    """Count the set bits below ``position``, which must be less than 63."""
    return bit_count(bitset.bitwiseAND(single(position) - 1))


def bits_above(bitset: Column, position: Column) -> Column:
    """Keep only the bits above ``position``, which must be less than 62."""
    return bitset.bitwiseAND(-single(position + 1))


def lowest(bitset: Column) -> Column:
    """Return the position of the lowest set bit, or null if the bitset is empty. Bit 63 must not be set."""
    return when(bitset != 0, bit_count(bitset.bitwiseAND(-bitset) - 1))
