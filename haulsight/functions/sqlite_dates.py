"""SQL UDFs for two common SQLite date functions, so queries written for a SQLite copy of the orders run unchanged."""

from pyspark.sql import SparkSession

_SQL_UDF_DEFINITIONS = (
    # The Unix epoch is Julian day 2,440,587.5.
    "julianday(day DATE) RETURNS DOUBLE RETURN unix_date(day) + 2440587.5D",
    """
    strftime(pattern STRING, day DATE) RETURNS STRING RETURN if(
        contains(regexp_replace(pattern, '%[Ymd]', ''), '%'),
        raise_error('strftime supports only %Y, %m and %d, not all of ' || pattern),
        replace(
            replace(replace(pattern, '%Y', date_format(day, 'yyyy')), '%m', date_format(day, 'MM')),
            '%d',
            date_format(day, 'dd')
        )
    )
    """,
)


def register_sqlite_dates(spark: SparkSession) -> None:
    """Register `julianday(day)` and `strftime(pattern, day)` for this session.

    Format codes other than `%Y`, `%m` and `%d` raise an error.
    """
    for definition in _SQL_UDF_DEFINITIONS:
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {definition}")
