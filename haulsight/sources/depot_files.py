"""Line-based reading and writing of the CSV files that depots submit."""

from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from haulsight.functions.csv_text import matches
from haulsight.sources.folders import write_complete

# The line separator that `lay_out_files` writes. Reading with it preserves a lone CR or LF within a line.
CSV_LINE_END = "\r\n"


def _encode_folder_name(file_name: Column) -> Column:
    """Return the name as is if it is safe on all file systems, otherwise `~` followed by its URL-safe Base64."""
    encoded = F.translate(F.base64(file_name.cast("binary")), "+/=\r\n", "-_")
    return F.when(matches(file_name, r"[\w.-]+"), file_name).otherwise(
        F.concat(F.lit("~"), encoded)
    )


def _decode_file_name(folder_name: Column) -> Column:
    decoded = F.unbase64(F.translate(folder_name, "-_~", "+/")).cast("string")
    return F.when(folder_name.startswith("~"), decoded).otherwise(folder_name)


def lay_out_files(lines: DataFrame, path: str) -> None:
    """Write numbered lines as text, with one partition directory per file so large files can be written in parallel."""
    # Readers strip a byte-order mark (BOM) at the start of a part file, so insert an empty line before a leading BOM.
    line_text = F.regexp_replace("line_text", r"\A(?=\uFEFF)", CSV_LINE_END).alias(
        "line_text"
    )
    sorted_lines = (
        lines.select(
            _encode_folder_name(F.col("file_name")).alias("depot_file"),
            "line_no",
            line_text,
        )
        .repartitionByRange("depot_file", "line_no")
        .sortWithinPartitions("depot_file", "line_no")
    )
    write_complete(
        sorted_lines.drop("line_no"),
        path,
        "text",
        partitionBy="depot_file",
        lineSep=CSV_LINE_END,
    )


def read_lines(
    reader: DataFrameReader | DataStreamReader, path: str, line_sep: str | None = None
) -> DataFrame:
    """Read the `file_name` and `line_text` of every line under `path`, in batch or streaming mode.

    Supports both plain files and the partitioned output of `lay_out_files`. By default, CR, LF and CRLF all end a line.
    """
    file_path = F.col("_metadata.file_path")
    partition_value = F.substring_index(
        F.substring_index(file_path, "/depot_file=", -1), "/", 1
    )
    # Spark reports URI-encoded file names, so escape plus signs to stop them being decoded as spaces.
    base_name = F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))
    file_name = F.when(
        file_path.contains("/depot_file="), _decode_file_name(partition_value)
    ).otherwise(base_name)
    lines = reader.text(path, lineSep=line_sep, recursiveFileLookup=True)
    return lines.select(file_name.alias("file_name"), F.col("value").alias("line_text"))
