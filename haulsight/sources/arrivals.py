"""Split a stored table into arrival batches for backfilling incremental jobs."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_NUM_BATCHES = 3


def _split_by_range(
    df: DataFrame, range_key: Column, num_batches: int
) -> list[DataFrame]:
    """Split `df` into consecutive, similarly sized ranges of a non-null `range_key`, using pushed-down filters."""
    key_type = df.select(range_key).schema[0].dataType
    quantiles = F.percentile_approx(
        range_key, [i / num_batches for i in range(1, num_batches + 1)], 100
    )
    # Collect the bounds as strings so that the Python process's time zone cannot affect them.
    bounds = df.agg(quantiles.cast("array<string>")).first()[0] or []
    above_bounds = [range_key > F.lit(bound).cast(key_type) for bound in bounds[:-1]]
    return [
        df.filter(above_lower & ~above_upper)
        for above_lower, above_upper in pairwise(
            [F.lit(True), *above_bounds, F.lit(False)]
        )
    ]


def split_feed_into_batches(
    messages: DataFrame, num_batches: int = DEFAULT_NUM_BATCHES
) -> list[DataFrame]:
    """Split the change feed into consecutive batches by `received_at`."""
    return _split_by_range(messages, F.col("received_at"), num_batches)


def split_bookings_into_batches(
    bookings: DataFrame, num_batches: int = DEFAULT_NUM_BATCHES
) -> list[DataFrame]:
    """Split bookings into consecutive batches by `booking_no`."""
    return _split_by_range(bookings, F.col("booking_no"), num_batches)


def split_files_into_batches(
    lines: DataFrame, num_batches: int = DEFAULT_NUM_BATCHES
) -> list[DataFrame]:
    """Batch depot lines by file name hash, keeping files whole. Files are independent, so their order is not kept."""
    return [
        lines.filter(F.pmod(F.xxhash64("file_name"), num_batches) == bucket)
        for bucket in range(num_batches)
    ]
