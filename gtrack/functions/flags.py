"""SAM flag bits as column expressions.

The flag integer packs twelve read properties into bits. Everything here is a
native Spark expression, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# SAM flag bits, from the SAM format specification.
PAIRED = 1
PROPER_PAIR = 2
UNMAPPED = 4
MATE_UNMAPPED = 8
REVERSE = 16
MATE_REVERSE = 32
FIRST_OF_PAIR = 64
SECOND_OF_PAIR = 128
SECONDARY = 256
QC_FAIL = 512
DUPLICATE = 1024
SUPPLEMENTARY = 2048


def _true(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(False))


def _false(name: str) -> Column:
    return ~F.coalesce(F.col(name), F.lit(True))


def pack_flags_expr() -> Column:
    """Flag integer from the stored property booleans of an alignment track.

    Bit 4 is set when the read is not mapped and bit 8 when a paired read's
    mate is not mapped; every other bit mirrors one boolean. An unknown
    property sets no bit.
    """
    bits = [
        (PAIRED, _true("readPaired")),
        (PROPER_PAIR, _true("properPair")),
        (UNMAPPED, _false("readMapped")),
        (MATE_UNMAPPED, _true("readPaired") & _false("mateMapped")),
        (REVERSE, _true("readNegativeStrand")),
        (MATE_REVERSE, _true("mateNegativeStrand")),
        (FIRST_OF_PAIR, _true("firstOfPair")),
        (SECOND_OF_PAIR, _true("secondOfPair")),
        (SECONDARY, _true("secondaryAlignment")),
        (QC_FAIL, _true("failedVendorQualityChecks")),
        (DUPLICATE, _true("duplicateRead")),
        (SUPPLEMENTARY, _true("supplementaryAlignment")),
    ]
    total = F.lit(0)
    for bit, cond in bits:
        total = total + F.when(cond, F.lit(bit)).otherwise(F.lit(0))
    return total.cast("int")


def has_bits(flag: Column | str, mask: int) -> Column:
    """True when every bit of ``mask`` is set in ``flag``."""
    flag = F.col(flag) if isinstance(flag, str) else flag
    return (flag.bitwiseAND(F.lit(mask))) == F.lit(mask)


def lacks_bits(flag: Column | str, mask: int) -> Column:
    """True when no bit of ``mask`` is set in ``flag``."""
    flag = F.col(flag) if isinstance(flag, str) else flag
    return (flag.bitwiseAND(F.lit(mask))) == F.lit(0)


def strand_expr(flag: Column | str = "flag", compat: bool = False) -> Column:
    """+1 for the forward strand and -1 for the reverse one.

    ``compat=True`` gives the reversed sign some older viewers expect.
    """
    forward, reverse = (-1, 1) if compat else (1, -1)
    return F.when(has_bits(flag, REVERSE), F.lit(reverse)).otherwise(F.lit(forward)).cast("int")


# Reads that take part in depth and coverage: mapped, primary, not duplicates.
COUNTED_READ_EXCLUDE = UNMAPPED | SECONDARY | DUPLICATE | SUPPLEMENTARY
