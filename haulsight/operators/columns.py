"""Row-level column transformations that require no shuffle."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulsight.functions.csv_text import matches
from haulsight.functions.dates import utc_date

_DATETIME_PATTERN = (
    r"(?!0000)\d{4}-\d\d-\d\d(?:[ T](?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d(?:\.\d+)?)?)?"
)


def update_where(
    df: DataFrame, condition: Column, assignments: Mapping[str, Column]
) -> DataFrame:
    """Apply `assignments` to rows matching `condition`, like SQL's `UPDATE ... SET ... WHERE`.

    All expressions are evaluated against the original row. A null condition is treated as false.
    """
    return df.withColumns(
        {
            name: F.when(condition, value).otherwise(F.col(name))
            for name, value in assignments.items()
        }
    )


def project_columns(
    df: DataFrame, add: Mapping[str, Column], drop: Sequence[str] = ()
) -> DataFrame:
    """Add or replace the derived columns in `add`, then remove the intermediate columns in `drop`."""
    return df.withColumns(dict(add)).drop(*drop)


def normalize_dates(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Convert the string and timestamp columns listed in `columns` to dates.

    Strings and `timestamp_ntz` values keep their date as written; `timestamp` values use their UTC date.
    Strings must be valid `YYYY-MM-DD` dates with an optional time. Any other string fails the job,
    regardless of ANSI mode.
    """

    def parse_date(name: str) -> Column:
        raw_value = F.col(name)
        parsed_date = F.when(
            matches(raw_value, _DATETIME_PATTERN),
            F.substring(raw_value, 1, 10).try_cast("date"),
        )
        parse_error = F.raise_error(
            F.concat(F.lit(f"{name} is not a date: "), raw_value)
        )
        return F.when(raw_value.isNotNull(), F.coalesce(parsed_date, parse_error))

    converters = {
        "string": parse_date,
        "timestamp": utc_date,
        "timestamp_ntz": F.to_date,
    }
    return df.withColumns(
        {
            name: converters[dtype](name)
            for name, dtype in df.dtypes
            if name in columns and dtype in converters
        }
    )
