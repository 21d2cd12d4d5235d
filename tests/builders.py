"""Builders for small test tables. All names, addresses and links are synthetic."""

import os
from collections.abc import Iterable, Mapping
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from tokensieve.clock import EXPORT_TIME
from tokensieve.schemas import (
    EXPORTED_TABLES,
    FEEDS,
    PAIR_COLUMNS,
    PRIORITY,
    UPDATE_TIMESTAMP,
    TABLES,
)

NOW = EXPORT_TIME

# Passes the admission filter, matches no purge rule and scores 0.6375.
VALID_PAIR = dict.fromkeys(PAIR_COLUMNS) | {
    "id": "a",
    "address": "pool-a",
    "token_address": "abcpump",
    "name": "Name",
    "symbol": "NAME",
    "volume": 250.0,
    "buys_count": 20,
    "sells_count": 10,
    "fdv": 5000.0,
    "price_usd": 0.0005,
    "created_timestamp": NOW,
    "init_liq_usd": 1000.0,
    "init_liq_quote": 80.0,
    "init_liq_token": 1e6,
    "init_liq_timestamp": NOW,
    "cur_liq_usd": 1500.0,
    "lp_burned_perc": 100.0,
    "dex_i": 6,
    "ignored": False,
    "mint_authority": False,
    "freeze_authority": False,
}


def observations(*overrides: Mapping) -> list[dict]:
    """Build one observation per set of ``VALID_PAIR`` overrides, numbered from 1 and one second apart."""
    return [
        {**VALID_PAIR, "seq": seq, "observed_ts": NOW + seq, **override}
        for seq, override in enumerate(overrides, 1)
    ]


def token(token_id: str, **overrides: object) -> dict:
    return {
        **VALID_PAIR,
        "id": token_id,
        "address": f"pool-{token_id}",
        PRIORITY: 0.0,
        UPDATE_TIMESTAMP: NOW,
        **overrides,
    }


def snapshots(
    token_id: str,
    scores: Iterable[float | None],
    timestamps: Iterable[int],
    first_id: int = 1,
) -> list[dict]:
    return [
        {
            "id": snapshot_id,
            "token_id": token_id,
            "composite_score": score,
            "created_timestamp": timestamp,
        }
        for snapshot_id, (score, timestamp) in enumerate(
            zip(scores, timestamps, strict=True), first_id
        )
    ]


def write_file(path: Path, table_name: str, rows: Iterable[Mapping]) -> None:
    table = TABLES[table_name]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(table.schema)).drop_columns(
            table.lineage
        ),
        path,
    )


def write_source(directory: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables to ``directory``. Tables that are not provided are written empty."""
    for table_name in (*FEEDS, *EXPORTED_TABLES):
        write_file(
            directory / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(directory)


def read_rows(directory: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{directory}/{table_name}.parquet").to_pylist()


def collect_by_key(df: DataFrame, key: str, *columns: str) -> dict:
    """Collect a dict mapping each unique key to its column value, or to a tuple if several columns are given."""
    rows = df.select(key, *columns).collect()
    assert len({row[0] for row in rows}) == len(rows), f"{key} is not unique"
    return {row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows}


def publish_stream_file(
    directory: Path, table_name: str, file_index: int, rows: list[dict]
) -> None:
    staging_path = directory / f"{table_name}.parquet" / f".piece-{file_index}"
    write_file(staging_path, table_name, rows)
    os.utime(staging_path, (NOW + file_index, NOW + file_index))
    staging_path.rename(staging_path.with_name(f"piece-{file_index}.parquet"))
