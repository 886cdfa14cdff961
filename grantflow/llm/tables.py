"""Helpers shared by the corpus operators: text rows, row keys and tables kept in the shared folder."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grantflow.session import work_folder
from grantflow.sources.files import delete_folder

# Words are runs of anything but space and the control characters 9 to 13.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_rows(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *more: str) -> DataFrame:
    """Only the id and text (null: empty) of ``docs``, and the columns named in ``more``, with a row key.

    ``row_key`` hashes id and text, so it is never null, does not depend on
    how rows are dealt out, and is shared only by repeated rows.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    return docs.select(F.col(id_col).alias("doc_id"), text.alias("text"), *more).withColumn("row_key", row_key())


def row_key(id_col: str = "doc_id", text_col: str = "text") -> Column:
    """Key of a document row: a hash of its id and text."""
    return F.xxhash64(F.col(id_col), F.coalesce(F.col(text_col).cast("string"), F.lit("")))


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared work folder and return the written table.

    The written table cuts the lineage: when an executor is lost, later steps
    read files again instead of repeating the work.
    """
    path = work_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Scratch:
    """Intermediate tables of one operator, kept like those of :func:`saved` and deleted together once it is done."""

    def __init__(self) -> None:
        self._made: list[tuple[SparkSession, str]] = []

    def save(self, df: DataFrame, purpose: str) -> DataFrame:
        path = work_folder(df.sparkSession, purpose)
        self._made.append((df.sparkSession, path))
        df.write.parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)

    def clear(self) -> None:
        for spark, path in self._made:
            delete_folder(spark, path)
        self._made.clear()


def map_rows(rows: DataFrame, function: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]], schema: str,
             id_col: str = "doc_id") -> DataFrame:
    """``mapInPandas`` for rows with an id, whose type ``schema`` gives as text.

    pandas turns whole numbers beside nulls into doubles, which lose digits, so
    ids travel as text and get their own type back.
    """
    kind = rows.schema[id_col].dataType
    found = rows.withColumn(id_col, F.col(id_col).cast("string")).mapInPandas(function, schema)
    return found.withColumn(id_col, F.col(id_col).cast(kind))


def laid_out(df: DataFrame, order: list[str], amount: str, purpose: str) -> DataFrame:
    """``df`` with ``before``: the sum of ``amount`` over all rows ahead of it in the order of the given columns.

    Rows are dealt out by ranges of the order and written; each range is summed
    on its own and starts at the total of the ranges before it, so no task sees
    more than one range.
    """
    ranged = saved(df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()), purpose)
    totals = ranged.groupBy("_range").agg(F.sum(amount).alias("_total"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("_range", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_start"))
    ahead = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        ranged.withColumn("_ahead", F.coalesce(F.sum(amount).over(ahead), F.lit(0)))
        .join(starts, "_range")
        .withColumn("before", F.col("_start") + F.col("_ahead"))
        .drop("_range", "_start", "_ahead")
    )
