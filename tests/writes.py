"""Measure how much data a job writes to intermediate tables."""

from collections import Counter

import pyarrow.dataset as ds
import pytest
from pyspark.sql import DataFrameWriter


def count_copied_values(monkeypatch: pytest.MonkeyPatch) -> Counter:
    """Patch the Parquet writer and return a running count of intermediate rows written per column name."""
    row_counts = Counter()
    original_write = DataFrameWriter.parquet

    def write_and_count(writer: DataFrameWriter, path: str) -> None:
        original_write(writer, path)
        dataset = ds.dataset(path.removeprefix("file:"))
        row_counts.update(dict.fromkeys(dataset.schema.names, dataset.count_rows()))

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_count)
    return row_counts
