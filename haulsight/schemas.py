"""Input table schemas and schema validation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _fields(**types: DataType) -> list[StructField]:
    return [StructField(name, data_type) for name, data_type in types.items()]


_BOOKED_FIELDS = _fields(
    order_date=DateType(),
    shipping_mode=StringType(),
    carrier=StringType(),
    origin_region=StringType(),
    destination_region=StringType(),
    order_value=DoubleType(),
    weight_kg=DoubleType(),
    customer_segment=StringType(),
)

SHIPMENTS = StructType(
    _fields(order_id=StringType())
    + _BOOKED_FIELDS
    + _fields(
        promised_delivery_date=DateType(),
        actual_delivery_date=DateType(),
        freight_cost=DoubleType(),
    )
)
SHIPMENT_UPDATES = StructType(
    _fields(
        update_id=LongType(),
        change_type=StringType(),
        changed_at=TimestampNTZType(),
        received_at=TimestampNTZType(),
    )
    + SHIPMENTS.fields
    + _fields(remark=StringType())
)
BOOKINGS = StructType(
    _fields(booking_no=LongType()) + _BOOKED_FIELDS + _fields(shift_days=IntegerType())
)
EXPORT_LINES = StructType(
    _fields(file_name=StringType(), line_no=LongType(), line_text=StringType())
)
LANE_DISTANCES = StructType(
    _fields(
        origin_region=StringType(),
        destination_region=StringType(),
        distance_km=IntegerType(),
    )
)
SERVICE_LEVELS = StructType(_fields(shipping_mode=StringType(), sla_days=IntegerType()))
RATE_CARDS = StructType(
    _fields(
        shipping_mode=StringType(),
        base_rate=DoubleType(),
        weight_rate=DoubleType(),
        surcharge=DoubleType(),
    )
)
CARRIER_CAPACITY = StructType(
    _fields(
        commitment_id=LongType(),
        carrier=StringType(),
        capacity_month=DateType(),
        max_orders=IntegerType(),
    )
)
PENALTY_TERMS = StructType(
    _fields(
        shipping_mode=StringType(),
        daily_penalty_pct=DoubleType(),
        max_penalty_pct=DoubleType(),
    )
)
SEGMENT_MARGINS = StructType(
    _fields(customer_segment=StringType(), gross_margin_pct=DoubleType())
)

SHIPMENT_COLUMNS = tuple(SHIPMENTS.names)
DATE_COLUMNS = ("order_date", "promised_delivery_date", "actual_delivery_date")
AMOUNT_COLUMNS = ("order_value", "weight_kg", "freight_cost")
NAME_COLUMNS = (
    "shipping_mode",
    "carrier",
    "origin_region",
    "destination_region",
    "customer_segment",
)
REQUIRED_COLUMNS = ("order_id", "order_date", "promised_delivery_date")

LANE = ("origin_region", "destination_region")
CARRIER_LANE = ("carrier", *LANE)
MODE_CARRIER = ("shipping_mode", "carrier")


class SchemaError(ValueError):
    """Raised when an expected input column is missing or has the wrong type."""


def with_string_dates(schema: StructType) -> StructType:
    """Return `schema` with its date fields changed to strings."""
    types = {
        field.name: StringType() if field.dataType == DateType() else field.dataType
        for field in schema
    }
    return StructType(_fields(**types))


def check_schema(actual_schema: StructType, expected_schema: StructType) -> None:
    """Raise `SchemaError` listing every expected column that is missing or has the wrong type."""
    actual_types = {field.name: field.dataType for field in actual_schema}
    errors = []
    for field in expected_schema:
        if field.name not in actual_types:
            errors.append(f"{field.name} is missing")
        elif actual_types[field.name] != field.dataType:
            actual = actual_types[field.name].simpleString()
            expected = field.dataType.simpleString()
            errors.append(f"{field.name} is {actual}, not {expected}")
    if errors:
        raise SchemaError("; ".join(errors))


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Validate `df` against `schema` and select the schema's columns in order, replacing NaN with null.

    Spark sorts NaN above every number, so a remaining NaN would count as an outlier and propagate through sums.
    """
    check_schema(df.schema, schema)
    return df.select(
        *(
            (
                F.nanvl(field.name, F.lit(None).cast("double")).alias(field.name)
                if field.dataType == DoubleType()
                else field.name
            )
            for field in schema
        )
    )
