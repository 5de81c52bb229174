"""Explicit table schemas. Schema inference is not used, so a malformed file cannot change a column's type."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _fields(**column_types: DataType) -> list[StructField]:
    return [StructField(name, data_type) for name, data_type in column_types.items()]


SALE_SCHEMA = StructType(
    _fields(
        order_id=LongType(),
        customer_id=LongType(),
        product=StringType(),
        city=StringType(),
        amount=DoubleType(),
        quantity=LongType(),
        order_date=StringType(),
    )
)
SALE_COLUMNS = tuple(SALE_SCHEMA.names)

# An order's non-key columns. Rows of an order that match on all of these are the same version.
ORDER_VALUE_COLUMNS = (
    "customer_id",
    "product",
    "city",
    "amount",
    "quantity",
    "order_date",
)

CLEAN_SALE_SCHEMA = StructType(
    SALE_SCHEMA.fields + _fields(total_value=DoubleType(), order_size=StringType())
)

FACT_SCHEMA = StructType(
    _fields(
        order_id=LongType(),
        customer_id=LongType(),
        city_id=LongType(),
        product_id=LongType(),
        date_id=LongType(),
        amount=DoubleType(),
        quantity=LongType(),
        total_value=DoubleType(),
        order_size=StringType(),
    )
)

SOURCE_TABLES = {
    "bronze_sales": StructType(
        SALE_SCHEMA.fields
        + _fields(batch_id=LongType(), ingested_at=TimestampNTZType())
    ),
    "sales_extract": SALE_SCHEMA,
    "sales_csv_lines": StructType(
        _fields(file_id=LongType(), line_no=LongType(), line_text=StringType())
    ),
    "sales_changes": StructType(
        _fields(
            change_id=LongType(),
            change_type=StringType(),
            changed_at=TimestampNTZType(),
        )
        + SALE_SCHEMA.fields
    ),
    "erasure_requests": StructType(
        _fields(
            request_id=LongType(),
            customer_id=LongType(),
            requested_at=TimestampNTZType(),
        )
    ),
    "known_cities": StructType(_fields(city=StringType(), province=StringType())),
    "known_products": StructType(
        _fields(
            product=StringType(),
            category=StringType(),
            min_price=DoubleType(),
            max_price=DoubleType(),
        )
    ),
    "quality_rules": StructType(
        _fields(
            rule_id=LongType(),
            rule_type=StringType(),
            column_name=StringType(),
            min_value=DoubleType(),
            max_value=DoubleType(),
            strict_min=BooleanType(),
            value_set=ArrayType(StringType()),
            mostly=DoubleType(),
        )
    ),
}
