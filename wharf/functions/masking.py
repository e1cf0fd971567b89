"""Pseudonyms that only the holder of a key can compute, in built-in functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ROUNDS = 6


def masked_text(value: Column, key: Column) -> Column:
    """64 hex digits that stand for a text; null stays null."""
    return F.sha2(F.concat(key, F.sha2(F.concat(key, value), 256)), 256)


def masked_number(value: Column, key: Column) -> Column:
    """Another 64-bit number for each number; null stays null.

    Each round mixes one half of the bits into the other in a way that can be undone with the
    key, so different numbers never get the same pseudonym.
    """
    value = value.cast("bigint")
    high, low = F.shiftrightunsigned(value, 32), value.bitwiseAND(F.lit(0xFFFFFFFF))
    for turn in range(ROUNDS):
        mixed = F.conv(F.substring(masked_text(F.concat(F.lit(f"{turn} "), low.cast("string")), key), 1, 8), 16, 10)
        high, low = low, high.bitwiseXOR(mixed.cast("bigint"))
    return F.shiftleft(high, 32).bitwiseOR(low)
