"""Normalization of carrier, mode, region and segment names."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def plain_name(column: str) -> Column:
    """Trim and lowercase a name so that its common variants compare equal."""
    return F.lower(F.trim(column))
