"""Mixed-case checksummed address display (EIP-55).

Hex letter ``i`` of the address is upper-case when hex digit ``i`` of the
Keccak-256 hash of the 40 lower-case hex characters is 8 or above.  Spark has
no Keccak function, so the hash runs in a vectorised pandas UDF; callers apply
it to *distinct* addresses and join the result back, so each address is hashed
once however many rows carry it.

Keccak-256 here is the original Keccak submission (padding byte 0x01), not
SHA3-256 (padding byte 0x06); its constants are derived from the rules of the
specification instead of being tabulated.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

_MASK = (1 << 64) - 1
_RATE_BYTES = 136  # 1088-bit rate for a 256-bit output


def _round_constants() -> list[int]:
    """The 24 iota constants, generated by the degree-8 LFSR of the specification."""
    state = 1
    constants = []
    for _ in range(24):
        value = 0
        for j in range(7):
            if state & 1:
                value |= 1 << ((1 << j) - 1)
            state = ((state << 1) ^ 0x71) & 0xFF if state & 0x80 else state << 1
        constants.append(value)
    return constants


def _rotation_offsets() -> dict[tuple[int, int], int]:
    """Rho offsets: lane (x, y) after t steps of (x, y) -> (y, 2x + 3y) rotates by (t+1)(t+2)/2."""
    offsets = {(0, 0): 0}
    x, y = 1, 0
    for t in range(24):
        offsets[(x, y)] = ((t + 1) * (t + 2) // 2) % 64
        x, y = y, (2 * x + 3 * y) % 5
    return offsets


_ROUND_CONSTANTS = _round_constants()
_ROTATIONS = _rotation_offsets()


def _rotl(value: int, shift: int) -> int:
    return ((value << shift) | (value >> (64 - shift))) & _MASK if shift else value


def _permute(lanes: list[list[int]]) -> None:
    for constant in _ROUND_CONSTANTS:
        parity = [lanes[x][0] ^ lanes[x][1] ^ lanes[x][2] ^ lanes[x][3] ^ lanes[x][4] for x in range(5)]
        for x in range(5):
            d = parity[(x - 1) % 5] ^ _rotl(parity[(x + 1) % 5], 1)
            for y in range(5):
                lanes[x][y] ^= d
        moved = [[0] * 5 for _ in range(5)]
        for x in range(5):
            for y in range(5):
                moved[y][(2 * x + 3 * y) % 5] = _rotl(lanes[x][y], _ROTATIONS[(x, y)])
        for x in range(5):
            for y in range(5):
                lanes[x][y] = moved[x][y] ^ ((~moved[(x + 1) % 5][y]) & moved[(x + 2) % 5][y])
        lanes[0][0] ^= constant


def keccak256(data: bytes) -> bytes:
    """Keccak-256 digest of ``data``."""
    padded = bytearray(data)
    padded.append(0x01)
    while len(padded) % _RATE_BYTES:
        padded.append(0)
    padded[-1] |= 0x80
    lanes = [[0] * 5 for _ in range(5)]
    for start in range(0, len(padded), _RATE_BYTES):
        block = padded[start:start + _RATE_BYTES]
        for i in range(_RATE_BYTES // 8):
            lanes[i % 5][i // 5] ^= int.from_bytes(block[8 * i:8 * i + 8], "little")
        _permute(lanes)
    out = b"".join(lanes[i % 5][i // 5].to_bytes(8, "little") for i in range(4))
    return out


def to_checksum_address(address: str | None) -> str | None:
    """EIP-55 form of a ``0x`` address; None for anything that is not 40 hex digits."""
    if not isinstance(address, str) or len(address) != 42 or not address.startswith(("0x", "0X")):
        return None
    body = address[2:].lower()
    if any(ch not in "0123456789abcdef" for ch in body):
        return None
    digest = keccak256(body.encode("ascii")).hex()
    return "0x" + "".join(ch.upper() if ch.isalpha() and int(h, 16) >= 8 else ch for ch, h in zip(body, digest))


@pandas_udf(StringType())
def checksum_column(addresses: pd.Series) -> pd.Series:
    return addresses.map(to_checksum_address)


def checksum_addresses(df: DataFrame, col: str, out_col: str = "checksummed") -> DataFrame:
    """Add the checksummed form of ``col``: hashed once per distinct address, then joined back."""
    distinct = df.select(F.lower(col).alias("__lower")).where(F.col("__lower").isNotNull()).distinct()
    forms = distinct.select("__lower", checksum_column(F.col("__lower")).alias(out_col))
    return df.join(forms, F.lower(df[col]) == forms["__lower"], "left").drop("__lower")
