"""Token amounts: uint256 values held as decimal or hex text.

Amounts reach 78 decimal digits, beyond Spark's 38-digit decimals.  The text is
the source of truth.  For arithmetic it is split into limbs of 18 digits, which
are decimals that Spark multiplies and sums exactly; carrying puts them together
again.  Everything stays in column expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HEX_PATTERN = r"^0[xX][0-9a-fA-F]+\z"
DIGITS_PATTERN = r"^[0-9]+\z"

LIMB_DIGITS = 18
LIMB_BASE = 10**LIMB_DIGITS
#: Hex digits of a uint256, and how many of them are read as one number.
HEX_DIGITS = 64
HEX_CHUNK = 16


def hex_digits(hex_text: Column) -> Column:
    """Hex digits without prefix and leading zeros ('0' for zero); null if not hex."""
    stripped = F.regexp_replace(F.lower(hex_text), r"^0x0*", "")
    return F.when(hex_text.rlike(HEX_PATTERN), F.when(stripped == "", F.lit("0")).otherwise(stripped))


def _number(value: int) -> Column:
    return F.lit(str(value)).cast("decimal(18,0)")


def _carried(limbs: Column) -> Column:
    """Decimal text of a number given as an array of limbs (``decimal(38,0)``, lowest first), which may exceed 18 digits."""
    base = F.lit(str(LIMB_BASE)).cast("decimal(19,0)")

    def add(done: Column, limb: Column) -> Column:
        total = (done["carry"] + limb).cast("decimal(38,0)")
        low = (total % base).cast("decimal(38,0)")
        # The rest is a multiple of the base, so the division is exact.
        carry = ((total - low).cast("decimal(38,0)") / base).cast("decimal(38,0)")
        return F.struct(carry.alias("carry"), F.concat(F.lpad(low.cast("string"), LIMB_DIGITS, "0"), done["text"]).alias("text"))

    start = F.struct(F.lit(0).cast("decimal(38,0)").alias("carry"), F.lit("").alias("text"))
    text = F.aggregate(limbs, start, add, lambda done: F.concat(done["carry"].cast("string"), done["text"]))
    return F.regexp_replace(text, r"^0+(?=[0-9])", "")


def hex_to_text(hex_text: Column) -> Column:
    """Exact base-10 text of a uint256 in hex; null for invalid hex and for values beyond 256 bits.

    The 64 hex digits are four numbers of 64 bits.  Each is multiplied by the
    limbs of its power of two; a sum of four such products stays below 10^38.
    """
    digits = hex_digits(hex_text)
    padded = F.lpad(digits, HEX_DIGITS, "0")
    n_chunks = HEX_DIGITS // HEX_CHUNK
    chunks = [
        F.conv(F.substring(padded, HEX_DIGITS - HEX_CHUNK * (k + 1) + 1, HEX_CHUNK), 16, 10).cast("decimal(20,0)")
        for k in range(n_chunks)
    ]
    limbs = []
    for place in range(n_chunks + 1):
        limb = F.lit(0).cast("decimal(38,0)")
        for k, chunk in enumerate(chunks):
            factor = 16 ** (HEX_CHUNK * k) // LIMB_BASE**place % LIMB_BASE
            if factor:
                limb = (limb + (chunk * _number(factor)).cast("decimal(38,0)")).cast("decimal(38,0)")
        limbs.append(limb)
    return F.when(F.length(digits) <= HEX_DIGITS, _carried(F.array(*limbs)))


def is_whole_number_text(text: Column) -> Column:
    return F.coalesce(text.rlike(DIGITS_PATTERN), F.lit(False))


def _limbs(text: Column) -> Column:
    """The 18-digit limbs of digit text of any length, lowest first."""
    n = F.ceil(F.length(text) / LIMB_DIGITS).cast("int")
    padded = F.lpad(text, n * LIMB_DIGITS, F.lit("0"))
    return F.transform(
        F.sequence(F.lit(1), n),
        lambda k: F.substr(padded, (n - k) * LIMB_DIGITS + 1, F.lit(LIMB_DIGITS)).cast("decimal(28,0)"))


def sum_amounts(rows: DataFrame, keys: Sequence[str], amount: Column, name: str, sums: dict[str, Column]) -> DataFrame:
    """Per key the exact sum of an amount held as text (``name``), and the ordinary ``sums`` beside it.

    Every limb of an amount is a row of its own, so numbers of any length are
    summed, and combined before the shuffle.  Nulls are ignored; a value that is
    not a whole number makes the sum null.
    """
    valid = is_whole_number_text(amount)
    split = rows.select(
        *keys, *[value.alias(column) for column, value in sums.items()], (amount.isNotNull() & ~valid).alias("__bad"),
        F.posexplode(F.when(valid, _limbs(amount)).otherwise(F.array(F.lit(None).cast("decimal(28,0)")))).alias("__place", "__limb"))
    first = F.col("__place") == 0
    by_place = split.groupBy(*keys, "__place").agg(
        F.sum("__limb").alias("__limb"), F.max("__bad").alias("__bad"), *[F.sum(F.when(first, F.col(c))).alias(c) for c in sums])
    places = F.sort_array(F.collect_list(F.when(F.col("__limb").isNotNull(), F.struct("__place", "__limb"))))
    merged = by_place.groupBy(*keys).agg(places.alias("__places"), F.max("__bad").alias("__bad"), *[F.sum(c).alias(c) for c in sums])
    total = F.when(~F.col("__bad") & (F.size("__places") > 0), _carried(F.col("__places")["__limb"]))
    return merged.select(*keys, *sums, total.alias(name))


def token_usd(amount: Column, price: Column, decimals: Column) -> Column:
    """USD value of an amount in base units: amount / 10^decimals x price; null unless price > 0."""
    return F.when(
        price > 0,
        amount.cast("double") / F.pow(F.lit(10.0), decimals.cast("double")) * price,
    )
