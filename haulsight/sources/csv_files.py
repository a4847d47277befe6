"""CSV export and import of orders, preserving text and amounts exactly."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from haulsight.functions.csv_text import QUOTE_ESCAPE_OPTIONS

# RFC 4180 quoting, with no whitespace trimming.
_CSV_OPTIONS = QUOTE_ESCAPE_OPTIONS | {
    "header": True,
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Multiline CSV files are not splittable, so cap each file at a size that one task can handle.
MAX_ROWS_PER_FILE = 1_000_000


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite `path` with a directory of CSV files, each with a header. Nulls are written as empty fields."""
    df.write.mode("overwrite").options(
        maxRecordsPerFile=MAX_ROWS_PER_FILE, lineSep="\n", **_CSV_OPTIONS
    ).csv(path)


def read_csv(
    spark: SparkSession, path: str, schema: StructType, multiline: bool = True
) -> DataFrame:
    """Read CSV files with a header. Empty fields become null; a mismatched header or malformed value fails the job.

    With `multiline`, quoted fields may contain line breaks, so each file is read by a single task. Otherwise,
    large files are split across tasks, and the job fails unless every line is a complete record.
    """
    # Disable column pruning so that malformed records are detected regardless of which columns are selected.
    reader = spark.read.schema(schema).options(
        enforceSchema=False, mode="FAILFAST", columnPruning=False, **_CSV_OPTIONS
    )
    if not multiline:
        return reader.csv(path)
    # Without an explicit line separator, the parser normalizes line breaks inside quoted fields.
    header = spark.read.text(path, lineSep="\n").first()
    return reader.csv(
        path,
        multiLine=True,
        lineSep="\r\n" if header and header["value"].endswith("\r") else "\n",
    )
