"""Parse the raw JSON responses of the new-pairs feed inside the JVM."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    floor,
    isnotnull,
    lit,
    posexplode_outer,
    struct,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType, StructType

from tokensieve.schemas import DOUBLE, FLAG, RESPONSE_KEYS, RESPONSE_RECORD, TEXT
from tokensieve.session import setting
from tokensieve.sources.scratch import materialize


def deduplicate_responses(responses_df: DataFrame) -> DataFrame:
    """Deduplicate identical responses, counting the occurrences of each in ``deliveries``."""
    return responses_df.groupBy(*responses_df.columns).agg(
        count("*").alias("deliveries")
    )


def parse_responses(responses_df: DataFrame) -> DataFrame:
    """Replace each valid ``body`` with its parsed ``records``, and set a failure ``reason`` for invalid ones.

    Records stay untyped VARIANT values, so one invalid field cannot affect the others; see ``cast_record``.
    """
    # JSON allows duplicate keys, in which case the last value is used. Spark reads this setting while building the plan.
    with setting(
        responses_df.sparkSession, "spark.sql.variant.allowDuplicateKeys", True
    ):
        return materialize(_parse_json_bodies(responses_df))


def _parse_json_bodies(responses_df: DataFrame) -> DataFrame:
    # Spark's parser stops after the first JSON value. Parse [body, checksum] to detect trailing content in the body.
    checksum = xxhash64("body").cast("string")
    wrapped_json = try_parse_json(
        concat(lit("["), "body", lit(","), checksum, lit("]"))
    )
    is_valid_json = try_variant_get("sealed", "$[1]", "string").eqNullSafe(checksum)
    reason = (
        when(col("body").isNull() | ~col("body").rlike(r"[^ \t\r\n]"), "empty")
        .when(~is_valid_json, "malformed")
        .when(col("records").isNull(), "no_data")
    )
    return (
        # Emit the parsed value from a generator so that filters referencing it do not each parse the JSON again.
        responses_df.withColumn("sealed", explode(array(wrapped_json)))
        .withColumn(
            "records",
            when(
                is_valid_json, try_variant_get("sealed", "$[0].data", "array<variant>")
            ),
        )
        .withColumn("reason", reason)
        .withColumn("body", when(isnotnull("reason"), col("body")))
        .drop("sealed")
    )


def filter_malformed_responses(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.where("records IS NULL").drop("records")


def explode_response_records(parsed_df: DataFrame) -> DataFrame:
    """Explode valid responses into one row per element, with its 1-based ``position`` and typed ``record``."""
    # Use the outer variant so the optimizer does not extract the array again just to check whether it is empty.
    exploded_df = parsed_df.select(
        "response_id",
        "received_ms",
        posexplode_outer("records").alias("index", "record"),
    )
    position = (col("index") + 1).alias("position")
    record = cast_record(col("record")).alias("record")
    return exploded_df.where("index IS NOT NULL").select(
        "response_id", position, "received_ms", record
    )


def cast_record(record: Column) -> Column:
    """Cast a VARIANT record to its declared struct type. Missing or wrongly typed fields become null."""
    return _cast_field(record, "$", RESPONSE_RECORD)


def _cast_field(record: Column, path: str, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        paths = {
            name: f"{path}.{RESPONSE_KEYS.get(name, name)}" for name in data_type.names
        }
        return struct(
            *(
                _cast_field(record, paths[field.name], field.dataType).alias(field.name)
                for field in data_type
            )
        )
    if data_type == TEXT:
        return try_variant_get(record, path, "string")
    # A VARIANT cast would coerce "12", true and 12.5 to integers. Casting the field's JSON text rejects all three.
    json_text = to_json(try_variant_get(record, path, "variant"))
    if data_type == FLAG:
        return when(json_text == "false", False).when(json_text == "true", True)
    if data_type == DOUBLE:
        return json_text.try_cast(data_type)
    number = json_text.try_cast("decimal(38, 18)")
    return coalesce(
        json_text.try_cast(data_type),
        when(number == floor(number), number).try_cast(data_type),
    )
