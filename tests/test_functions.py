"""Column functions: amounts, times, addresses, checksums and stamps."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from grantflow.functions.addresses import ZERO_ADDRESS, canonical_address, is_address
from grantflow.functions.amounts import hex_to_text, sum_amounts, token_usd
from grantflow.functions.checksum import keccak256, to_checksum_address
from grantflow.functions.text import github_url
from grantflow.functions.times import day_month_year_text, epoch_millis_text, iso_instant_seconds, utc_datetime_text
from grantflow.plans.wallets import stamp_map


def test_hex_to_text_matches_python_int(spark):
    rng = random.Random(1)
    values = ["0x00", "0x3635c9adc5dea00001", "0x4b3b4ca85a86c47a098a224000000000", "0x" + "f" * 64, "0xAbC"]
    values += ["0x" + format(rng.getrandbits(rng.choice([8, 64, 100, 127, 128, 200, 256])), "x") for _ in range(200)]
    bad = ["", "0x", "12", "0xzz", None, "0x 1"]
    df = spark.createDataFrame([(v,) for v in values + bad], "h string")
    got = {r.h: r.t for r in df.select("h", hex_to_text(F.col("h")).alias("t")).collect()}
    for v in values:
        assert got[v] == str(int(v, 16))
    for v in bad:
        assert got[v] is None


def test_exact_text_sum_matches_python(spark):
    rng = random.Random(2)
    rows = [("g", str(rng.getrandbits(rng.choice([10, 64, 130, 250, 900])))) for _ in range(300)]
    rows += [("h", "12"), ("h", "1.5"), ("i", None), ("j", "007"), ("j", None), ("k", "0"), ("l", "9" * 96), ("l", "1"), ("m", "")]
    df = spark.createDataFrame(rows, "g string, v string")
    summed = sum_amounts(df, ["g"], F.col("v"), "s", {"n": F.lit(1), "known": F.col("v").isNotNull().cast("int")}).collect()
    out = {r.g: r.s for r in summed}
    assert out["g"] == str(sum(int(v) for g, v in rows if g == "g"))
    assert out["h"] is None and out["i"] is None and out["m"] is None and out["j"] == "7" and out["k"] == "0"
    assert out["l"] == "1" + "0" * 96
    assert {r.g: (r.n, r.known) for r in summed} == {
        "g": (300, 300), "h": (2, 2), "i": (1, 0), "j": (2, 1), "k": (1, 1), "l": (2, 2), "m": (1, 1)}


def test_token_usd(spark):
    df = spark.createDataFrame([("1000000000000000000", 2000.0, 18), ("1000000", 1.0, 6), ("5", 0.0, 18)],
                               "a string, p double, d bigint")
    got = [r.u for r in df.select(token_usd(F.col("a"), F.col("p"), F.col("d")).alias("u")).collect()]
    assert got == [2000.0, 1.0, None]


def test_addresses(spark):
    df = spark.createDataFrame([("0x" + "aB" * 20,), ("0x" + "a" * 40 + "\n",), ("12",), (None,)], "a string")
    got = [(r.ok, r.c) for r in df.select(is_address(F.col("a")).alias("ok"),
                                           canonical_address(F.col("a"), ZERO_ADDRESS).alias("c")).collect()]
    assert got == [(True, "0x" + "ab" * 20), (False, ZERO_ADDRESS), (False, ZERO_ADDRESS), (False, ZERO_ADDRESS)]


def test_github_url(spark):
    df = spark.createDataFrame([(None,), ("",), ("abc",)], "h string")
    assert [r.u for r in df.select(github_url(F.col("h")).alias("u")).collect()] == [None, None, "https://github.com/abc"]


def test_time_parsing(spark):
    df = spark.createDataFrame(
        [("1698931979000", "2023-09-03T10:56:16.573660+02:00", "3-May-2022", "2023-05-11 07:08:14"),
         ("18446744073709551615000", "junk", "", ""), (None, None, "31-Feb-2023", "2023-13-01 00:00:00")],
        "m string, iso string, dmy string, dt string",
    )
    rows = df.select(epoch_millis_text(F.col("m")).alias("m"), iso_instant_seconds(F.col("iso")).alias("iso"),
                     day_month_year_text(F.col("dmy")).alias("d"), utc_datetime_text(F.col("dt")).alias("t")).collect()
    assert rows[0].m == dt.datetime(2023, 11, 2, 13, 32, 59)
    assert rows[0].iso == dt.datetime(2023, 9, 3, 8, 56, 16)
    assert rows[0].d == dt.date(2022, 5, 3)
    assert rows[0].t == dt.datetime(2023, 5, 11, 7, 8, 14)
    assert all(v is None for v in rows[1]) and all(v is None for v in rows[2])


def test_keccak_and_checksum_vectors():
    assert keccak256(b"").hex() == "c5d2460186f7233c927e7db2dcc703c0e500b653ca82273b7bfad8045d85a470"
    assert keccak256(b"a" * 200).hex() == keccak256(bytes("a" * 200, "ascii")).hex()
    for address in ["0x5aAeb6053F3E94C9b9A09f33669435E7Ef1BeAed", "0xfB6916095ca1df60bB79Ce92cE3Ea74c37c5d359",
                    "0xdbF03B407c01E7cD3CBea99509d93f8DDDC8C6FB", "0xD1220A0cf47c7B9Be7A2E6BA89F429762e7b9aDb"]:
        assert to_checksum_address(address.lower()) == address
    assert to_checksum_address(ZERO_ADDRESS) == ZERO_ADDRESS
    assert to_checksum_address("0x12") is None


def test_stamp_map_keeps_last_value(spark):
    df = spark.createDataFrame(
        [([("A", "1"), ("B", "2"), ("A", "3"), (None, "9")],)], "s array<struct<stamp:string,score:string>>"
    )
    assert df.select(stamp_map(F.col("s")).alias("m")).first().m == {"A": "3", "B": "2"}
