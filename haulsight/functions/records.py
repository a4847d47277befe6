"""Helpers for building struct columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def make_struct(**fields: object) -> Column:
    """Build a struct from named fields, each a column or a literal."""
    return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))
