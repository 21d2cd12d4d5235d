"""Exact integer arithmetic on epoch timestamps, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, col, date_from_unix_date, lit, pmod

from tokensieve.clock import DAY, HOUR


def floor_to(timestamp: str | Column, step: int) -> Column:
    """Round ``timestamp`` down to a multiple of ``step``."""
    timestamp = col(timestamp) if isinstance(timestamp, str) else timestamp
    return timestamp - pmod(timestamp, lit(step))


def floor_div(timestamp: str | Column, step: int) -> Column:
    """Divide ``timestamp`` by ``step``, rounding down."""
    return call_function("div", floor_to(timestamp, step), lit(step))


def hour_start(timestamp: str) -> Column:
    return floor_to(timestamp, HOUR).alias("hour_start")


def received_second() -> Column:
    """Convert the collector's ``received_ms`` timestamp from milliseconds to whole seconds."""
    return floor_div("received_ms", 1000)


def utc_date(timestamp: str) -> Column:
    return date_from_unix_date(floor_div(timestamp, DAY).cast("int"))


def utc_hour(timestamp: str) -> Column:
    return pmod(floor_div(timestamp, HOUR), lit(24)).cast("int")
