"""Sales cleaning rules for the Silver table and for report inputs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, upper

from tillhouse.functions.dates import try_parse_date
from tillhouse.functions.planning import evaluate_once
from tillhouse.functions.sales import is_sale, order_size, total_value
from tillhouse.schemas import CLEAN_SALE_SCHEMA, SALE_COLUMNS


def clean_sales(df: DataFrame) -> DataFrame:
    """Keep rows with a positive price and quantity, upper-case the city, and add ``total_value`` and ``order_size``.

    Duplicates and nulls in other columns are retained, and ``order_date`` remains a string. Columns
    outside ``SALE_COLUMNS`` are passed through and placed last.
    """
    extra_cols = [name for name in df.columns if name not in SALE_COLUMNS]
    derived_cols = {
        "city": upper("city"),
        "total_value": total_value(),
        "order_size": order_size(),
    }
    return (
        df.filter(is_sale())
        .withColumns(derived_cols)
        .select(*CLEAN_SALE_SCHEMA.names, *extra_cols)
    )


def typed_sales(df: DataFrame) -> DataFrame:
    """Return cleaned sales with ``order_date`` parsed as a date, or null if it is invalid."""
    return clean_sales(df).withColumn("order_date", try_parse_date("order_date"))


def dated_sales(df: DataFrame) -> DataFrame:
    """Return the :func:`typed_sales` rows with a valid order date."""
    order_date = col("order_date")
    return (
        typed_sales(df)
        .withColumn("order_date", evaluate_once(order_date))
        .filter(order_date.isNotNull())
    )


def customer_sales(df: DataFrame) -> DataFrame:
    """Return the :func:`dated_sales` rows with a non-null ``customer_id``."""
    return dated_sales(df).filter(col("customer_id").isNotNull())
