"""Stream feed files from a directory and apply each micro-batch to a store exactly once."""

from collections.abc import Callable
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tokensieve.plans.cycle import track_progress_and_detect_late_data
from tokensieve.schemas import TABLES
from tokensieve.sources.folders import Folder, literally
from tokensieve.sources.scratch import materialize
from tokensieve.sources.store import Store, export_path, read_files


@dataclass(frozen=True)
class Pace:
    """Micro-batch trigger settings. By default, the query processes all available files in one micro-batch and stops.

    With ``poll_seconds`` it keeps running and polls for new files at that interval.
    """

    files_per_batch: int | None = None
    poll_seconds: int | None = None


AVAILABLE_NOW = Pace()


def read_stream(
    spark: SparkSession, source: str, table_name: str, pace: Pace
) -> DataFrame:
    """Stream the files of ``<table_name>.parquet`` with the declared schema, oldest first."""
    if not Folder(spark, source).has(f"{table_name}.parquet"):
        raise FileNotFoundError(export_path(source, table_name))
    reader = spark.readStream.schema(TABLES[table_name].schema)
    if pace.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", pace.files_per_batch)
    # The file source requires a plain path to be a directory. A glob can also match a single file.
    return reader.parquet(f"{literally(source)}/{{{table_name}}}.parquet")


def run_stream(
    stream: DataFrame,
    store: Store,
    stream_name: str,
    step: Callable[[DataFrame], object],
    pace: Pace,
) -> None:
    """Call ``step`` with each micro-batch's new or updated rows, inside a ``store`` transaction.

    The batch ID is committed with the tables, so a batch that Spark retries after a restart is not applied twice.
    Each use of a batch rereads all its columns, so a step that reuses it many times should materialize it.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not store.apply_once(stream_name, batch_id, lambda: step(batch_df)):
            # Force evaluation: Spark commits the state of upstream operators only if the batch is computed.
            batch_df.write.format("noop").mode("append").save()

    trigger = (
        {"processingTime": f"{pace.poll_seconds} seconds"}
        if pace.poll_seconds
        else {"availableNow": True}
    )
    query = (
        stream.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .option("checkpointLocation", f"{store.root}/_streams/{stream_name}")
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    store.expire(kept_versions=0)


def run_in_order(
    source: str,
    store: Store,
    stream_name: str,
    step: Callable[[DataFrame, bool], object],
    pace: Pace,
) -> None:
    """Stream the observations to a ``step`` whose results depend on their ``seq`` order.

    ``step`` normally receives a micro-batch and False. If a batch arrives out of order, it receives all observations
    so far and True, and must rebuild its state from scratch. This full replay rereads the feed files, so they must be
    retained for as long as late files can arrive.
    """

    def read_observations(files: DataFrame) -> DataFrame:
        return read_files(
            store.spark,
            "pair_observations",
            sorted(unquote(row.file) for row in files.collect()),
        )

    def process_batch(batch_df: DataFrame) -> None:
        # Reading directly from the source files allows column pruning on each use without materializing the batch.
        new_files = materialize(batch_df.select("file").distinct())
        all_files = store.append(f"{stream_name}_files", new_files)
        observations = read_observations(new_files)
        full_replay = track_progress_and_detect_late_data(
            store, stream_name, observations
        )
        step(read_observations(all_files) if full_replay else observations, full_replay)

    stream = read_stream(store.spark, source, "pair_observations", pace)
    run_stream(
        stream.withColumn("file", col("_metadata.file_path")),
        store,
        stream_name,
        process_batch,
        pace,
    )
