"""SQL-callable functions: make the calendar-month rule usable from spark.sql."""

from __future__ import annotations

from pyspark.sql import SparkSession


def register_functions(spark: SparkSession) -> None:
    """Register ``year_month(seconds, tz)`` as a temporary SQL function.

    It is a SQL function (no Python worker): the month of an epoch-seconds
    value on the clock of ``tz``, as the integer yyyyMM.
    """
    spark.sql(
        """
        CREATE OR REPLACE TEMPORARY FUNCTION year_month(seconds BIGINT, tz STRING)
        RETURNS INT
        RETURN CAST(
            year(convert_timezone('UTC', tz,
                 timestampadd(SECOND, seconds, TIMESTAMP_NTZ'1970-01-01 00:00:00'))) * 100
            + month(convert_timezone('UTC', tz,
                 timestampadd(SECOND, seconds, TIMESTAMP_NTZ'1970-01-01 00:00:00')))
            AS INT)
        """
    )
