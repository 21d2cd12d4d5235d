"""Apply the defaults and validate the constraints declared in table schemas, since Parquet does not enforce them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructType

from tokensieve.schemas import MAX_TEXT_LENGTH, TEXT, TableSchema


def conform_to_schema(
    df: DataFrame, table: TableSchema, *passthrough_cols: str
) -> DataFrame:
    """Select ``passthrough_cols``, followed by the table's columns cast to their declared types.

    Missing columns get their default value. Existing nulls are preserved.
    """

    def conform_column(name: str) -> Column:
        value = col(name) if name in df.columns else lit(table.defaults.get(name))
        return value.cast(table.columns[name]).alias(name)

    return df.select(*passthrough_cols, *map(conform_column, table.columns))


def find_schema_mismatches(actual_schema: StructType, table: TableSchema) -> list[str]:
    """Return a message for each declared column that is missing or has the wrong type. Lineage columns are optional."""
    actual_types = {
        field.name: field.dataType.simpleString() for field in actual_schema
    }
    return [
        f"{name} is {actual_types.get(name, 'missing')}, expected {data_type.simpleString()}"
        for name, data_type in table.columns.items()
        if actual_types.get(name) != data_type.simpleString()
        and (name in actual_types or name not in table.lineage)
    ]


def violation_conditions(table: TableSchema) -> dict[tuple[str, str], Column]:
    """Map each ``(column, rule)`` constraint to a condition that is true when a row violates it."""
    text_cols = [name for name, data_type in table.columns.items() if data_type == TEXT]
    return {
        **{(name, "not_null"): isnull(name) for name in table.required},
        **{(name, "too_long"): F.length(name) > MAX_TEXT_LENGTH for name in text_cols},
        **{
            (name, "not_allowed"): ~col(name).isin(*values)
            for name, values in table.allowed.items()
        },
    }


def find_domain_violations(df: DataFrame, table: TableSchema) -> DataFrame:
    """Return one row per invalid value and violated rule."""

    def build_violation(name: str, rule: str) -> Column:
        length = F.length(name).alias("value_length")
        return struct(lit(name).alias("column_name"), lit(rule).alias("rule"), length)

    violations = [
        when(failed, build_violation(*check))
        for check, failed in violation_conditions(table).items()
    ]
    return df.select(
        col(table.key).alias("row_id"), inline(array_compact(array(*violations)))
    )


def find_key_violations(
    existing: DataFrame, incoming: DataFrame, key: str
) -> DataFrame:
    """Return null and duplicate keys across the existing and incoming rows."""
    keys = existing.select(key, lit(True).alias("is_stored")).union(
        incoming.select(key, lit(False))
    )
    return (
        keys.groupBy(key)
        .agg(
            count_if("is_stored").alias("stored_rows"),
            count_if(~col("is_stored")).alias("incoming_rows"),
        )
        .where(isnull(key) | (col("stored_rows") + col("incoming_rows") > 1))
        .select(
            when(isnull(key), "null_key").otherwise("duplicate").alias("violation"),
            coalesce(col(key).cast("string"), lit("")).alias("key_value"),
            "stored_rows",
            "incoming_rows",
        )
    )
