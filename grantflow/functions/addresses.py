"""Address and hash expressions.

Addresses and hashes are stored lower-case.  Validation checks the shape only
(``0x`` and 40 hex digits), not the mixed-case checksum.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The all-zero address: the native coin as a token, and the stand-in program
# for rounds whose metadata names no valid program.
ZERO_ADDRESS = "0x0000000000000000000000000000000000000000"

# `\z` anchors at the very end of the text; `$` would also accept a trailing
# newline.
ADDRESS_PATTERN = r"^0x[0-9a-fA-F]{40}\z"


def is_address(c: Column) -> Column:
    """True when the text is ``0x`` plus 40 hex digits in any case; false for null."""
    return F.coalesce(c.rlike(ADDRESS_PATTERN), F.lit(False))


def canonical_address(c: Column, default: str | None = None) -> Column:
    """Lower-case form of a valid address, else ``default`` (null by default)."""
    fallback = F.lit(default) if default is not None else F.lit(None).cast("string")
    return F.when(is_address(c), F.lower(c)).otherwise(fallback)
