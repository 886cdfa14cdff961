"""State of the streaming loads: new batches beside a compacted table of one row per key.

Each micro-batch writes its rows to ``<table>/batch=<id>``, overwriting that one
folder, so a batch that is run again after a failure replaces its own output.
Once the batches are done, :func:`compact` folds them into the stored table
(:mod:`grantflow.sources.store`), which then has one row per key.  It rewrites
only the parts that the new rows belong to, and takes effect in one commit: when
it stops halfway, the batches still count and the next run folds them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from grantflow.operators.dedupe import first_per_key
from grantflow.session import join_path
from grantflow.sources.files import delete_folder, file_system, is_directory
from grantflow.sources.store import Store


def stream_source_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: folders as they are, a single file as a glob."""
    if is_directory(spark, path):
        return path
    return f"{path[:-1]}[{path[-1]}]"


def batch_folder(root: str, table: str, batch_id: int) -> str:
    return join_path(root, table, f"batch={batch_id}")


def batch_ids(spark: SparkSession, root: str, table: str) -> list[int]:
    """Ids of the completely written batches of a state table, empty ones included."""
    fs, location = file_system(spark, join_path(root, table, "batch=*", "_SUCCESS"))
    return sorted(int(found.getPath().getParent().getName().split("=")[1]) for found in fs.globStatus(location) or [])


def write_batch(df: DataFrame, root: str, table: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(batch_folder(root, table, batch_id))


def _folded(table: str) -> str:
    return f"last {table} batch"


def _new_batches(store: Store, table: str) -> list[int]:
    """Batches that the stored table does not hold yet."""
    last = int(store.notes.get(_folded(table), -1))
    return [batch for batch in batch_ids(store.spark, store.root, table) if batch > last]


def _read_batches(store: Store, table: str, schema: StructType, batches: list[int]) -> DataFrame:
    return store.spark.read.schema(schema).parquet(*[batch_folder(store.root, table, batch) for batch in batches])


def current_rows(
    spark: SparkSession, root: str, table: str, schema: StructType, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """One row per key over the stored table and the batches since; the first in ``order`` counts."""
    store = Store(spark, root)
    stored, batches = store.read(table, schema), _new_batches(store, table)
    if not batches:
        return stored
    return first_per_key(stored.unionByName(_read_batches(store, table, schema, batches)), keys, order)


def compact(
    spark: SparkSession,
    root: str,
    table: str,
    schema: StructType,
    keys: Sequence[str],
    order: Sequence[Column],
    part: Column,
    own_batches: Sequence[int] = (),
) -> None:
    """Fold all finished batches into the stored table, one row per key.

    ``part`` names the part of the table that a row belongs to.  Call it only
    between streams: a batch that is not committed yet may run again.  Folders
    of ``own_batches``, written by the caller, are deleted once they are folded.
    """
    store = Store(spark, root)
    batches = _new_batches(store, table)
    if not batches:
        return
    fresh = _read_batches(store, table, schema, batches)
    touched = [row[0] for row in fresh.select(part.cast("string")).distinct().collect()]
    run = store.run()
    if touched:
        stored = store.read(table, schema, [name for name in store.parts(table) if name in touched])
        run.replace_parts(table, first_per_key(stored.unionByName(fresh), keys, order), part)
    run.notes[_folded(table)] = str(batches[-1])
    run.commit()
    for batch in set(batches) & set(own_batches):
        delete_folder(spark, batch_folder(root, table, batch))
