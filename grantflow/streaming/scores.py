"""Current identity score per wallet across successive score dumps, as a stream.

Each micro-batch keeps the valid lines of the scoring community, quarantines
bad lines, and keeps the latest line per wallet as its rows of the score state.
The latest line wins (latest dump date, then larger line number), so dumps may
arrive out of order, replays change nothing, and wallets missing from a later
dump keep their row.  After each run the batches are folded into one row per
wallet, so further dumps add no state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantflow.plans import wallets as wallet_plans
from grantflow.schemas import SCORE_DUMP
from grantflow.session import join_path
from grantflow.sources.store import ONE_PART
from grantflow.streaming.state import compact, current_rows, stream_source_path, write_batch


def latest_line() -> list:
    """The latest line wins: latest dump date, then larger line number."""
    return [F.col("dump_date").desc(), F.col("line_no").desc()]


def _score_schema(spark: SparkSession):
    empty = spark.createDataFrame([], SCORE_DUMP)
    return wallet_plans.load_scores(empty, F.current_timestamp()).drop("updated_at", "stamps").schema


def process_score_batch(batch: DataFrame, batch_id: int, root: str, community: int) -> None:
    latest = wallet_plans.load_scores(batch, F.current_timestamp(), community).drop("updated_at", "stamps")
    write_batch(latest, root, "scores", batch_id)
    write_batch(wallet_plans.score_rejects(batch), root, "quarantine", batch_id)


def current_scores(spark: SparkSession, root: str) -> DataFrame:
    return current_rows(spark, root, "scores", _score_schema(spark), ["address"], latest_line())


def run_score_stream(
    spark: SparkSession,
    landing: str,
    root: str,
    community: int = wallet_plans.DEFAULT_COMMUNITY,
    max_files_per_trigger: int | None = None,
) -> None:
    """Process every dump file that has landed so far, fold the batches into the stored scores and stop."""
    done: list[int] = []

    def process(batch: DataFrame, batch_id: int) -> None:
        process_score_batch(batch, batch_id, root, community)
        done.append(batch_id)

    reader = spark.readStream.schema(SCORE_DUMP)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    source = reader.parquet(stream_source_path(spark, landing))
    query = (
        source.writeStream.foreachBatch(process)
        .option("checkpointLocation", join_path(root, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    # A dump holds wallets of all kinds, so the scores are one part.
    compact(spark, root, "scores", _score_schema(spark), ["address"], latest_line(), F.lit(ONE_PART), done)
