"""Incrementally ingest each row of a feed exactly once, regardless of file arrival order.

The store tracks processed files so they are not reopened, and consumed arrival numbers so a file that has grown or was
redelivered adds only new rows. Both are committed with the tables. For files consumed only up to a cutoff time, the
store also records that cutoff, so no row is processed twice while catching up on a backlog.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tokensieve.schemas import FEEDS
from tokensieve.sources.folders import Folder
from tokensieve.sources.scratch import materialize
from tokensieve.sources.store import Store, read_files


def consume_new_rows(
    store: Store,
    source: str,
    feed: str,
    consumer: str = "ingest",
    before: tuple[str, int] | None = None,
) -> DataFrame:
    """Return the feed rows that ``consumer`` has not yet consumed from ``source``, and mark them as consumed.

    ``before`` is a time column and an exclusive cutoff. Rows at or after it, or with a null time, stay unconsumed.
    """
    folder = Folder(store.spark, source)
    arrival_col = FEEDS[feed].key
    origin = f"{consumer}:{feed}:{folder.path}"
    files = folder.data_files(f"{feed}.parquet")
    processed_files = store.marks.get(origin, {})
    pending_files = {
        path: stats
        for path, stats in files.items()
        if processed_files.get(path) != stats
    }
    df = _read_unconsumed_rows(
        store, feed, pending_files, store.marks.pop(f"begun:{origin}", None)
    )
    if before is not None:
        time_col, cutoff = before
        df = df.where(col(time_col) < cutoff)
        store.marks[f"begun:{origin}"] = {
            "files": pending_files,
            "time": time_col,
            "limit": cutoff,
        }
    if origin in store.marks:
        arrival_range = df.agg(F.min(arrival_col), F.max(arrival_col)).first()
        consumed_df = store.read("taken_rows").where(
            (col("origin") == origin) & col("arrival").between(*arrival_range)
        )
        if not consumed_df.isEmpty():
            # Join on arrival numbers alone, so full rows are shuffled and materialized only if there are duplicates.
            duplicates_df = materialize(
                df.select(arrival_col).join(
                    consumed_df, col(arrival_col) == col("arrival"), "left_semi"
                )
            )
            if not duplicates_df.isEmpty():
                df = materialize(
                    df.join(duplicates_df, arrival_col, "left_anti").select(*df.columns)
                )
    store.append(
        "taken_rows",
        df.select(lit(origin).alias("origin"), col(arrival_col).alias("arrival")),
    )
    store.marks[origin] = files if before is None else processed_files
    return df


def _read_unconsumed_rows(
    store: Store, feed: str, files: dict[str, list[int]], checkpoint: dict | None
) -> DataFrame:
    """Read ``files``, skipping rows before the previous cutoff in files unchanged since ``checkpoint``."""
    unchanged_paths = {
        path
        for path, stats in files.items()
        if checkpoint and checkpoint["files"].get(path) == stats
    }
    df = read_files(
        store.spark, feed, [path for path in files if path not in unchanged_paths]
    )
    if not unchanged_paths:
        return df
    time_col = col(checkpoint["time"])
    remaining_df = read_files(store.spark, feed, sorted(unchanged_paths)).where(
        time_col.isNull() | (time_col >= checkpoint["limit"])
    )
    return remaining_df.unionByName(df)


def read_consumed_rows(store: Store, feed: str, consumer: str = "ingest") -> DataFrame:
    """Reread every file that ``consumer`` has fully processed, in any folder, and deduplicate by the feed's key."""
    files_per_folder = (
        files
        for origin, files in store.marks.items()
        if origin.startswith(f"{consumer}:{feed}:")
    )
    df = read_files(
        store.spark, feed, [path for files in files_per_folder for path in files]
    )
    return df.dropDuplicates([FEEDS[feed].key])
