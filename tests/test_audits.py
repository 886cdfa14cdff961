"""Key audits on rows the test builds: duplicate keys, exact copies and null key parts."""

from __future__ import annotations

from pyspark.sql import functions as F

from grantflow.plans.quality import key_violations


def test_key_violations_counts_exact_copies_and_null_keys(spark):
    rows = [
        ("a", 1, "x", None),   # three copies of one row, nulls included: two are extra
        ("a", 1, "x", None),
        ("a", 1, "x", None),
        ("a", 1, "y", None),   # same key, other content: a duplicate key row, not a copy
        ("b", 2, "x", [1, 2]),
        ("b", 2, "x", [1, 2]),  # a copy with a list column
        ("b", 2, "x", [2, 1]),  # list order differs: not a copy
        (None, 3, "z", None),  # null key part, twice as an exact copy
        (None, 3, "z", None),
        ("c", None, "z", None),
        ("d", 4, "w", None),
    ]
    df = spark.createDataFrame(rows, "k1 string, k2 bigint, v string, l array<bigint>")
    got = key_violations("made-up", df, [F.col("k1"), F.col("k2")]).first().asDict()
    assert got == {
        "feed": "made-up",
        "duplicate_keys": 3,     # (a, 1), (b, 2) and (null, 3)
        "duplicate_rows": 6,     # 3 + 2 + 1 rows beyond the first per key
        "exact_copies": 4,       # 2 + 1 + 1
        "null_keys": 3,          # two (null, 3) rows and one (c, null)
    }


def test_key_violations_on_a_clean_feed(spark):
    df = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v bigint")
    got = key_violations("clean", df, [F.col("k")]).first()
    assert (got["duplicate_keys"], got["duplicate_rows"], got["exact_copies"], got["null_keys"]) == (0, 0, 0, 0)
