"""Entry points that run the business reports on a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.reports import baskets, customers, products, revenue
from tillhouse.sources.tables import read_bronze, read_table


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute revenue, units and customers for any slice by year, city and product."""
    return revenue.revenue_cube(read_bronze(spark, data_dir))


def monthly_revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month and year-over-year revenue growth per city."""
    return revenue.compute_monthly_growth(read_bronze(spark, data_dir))


def daily_revenue_moving_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled daily series per city of revenue, rolling and year-to-date totals, and active customers."""
    return revenue.compute_moving_totals(read_bronze(spark, data_dir))


def weekday_order_size_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each city's sales by day of week and order size."""
    return revenue.compute_weekday_size_mix(read_bronze(spark, data_dir))


def province_category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each province's mix of product categories with the overall mix."""
    cities = read_table(spark, data_dir, "known_cities")
    catalogue = read_table(spark, data_dir, "known_products")
    return revenue.compute_category_mix_by_province(
        read_bronze(spark, data_dir), cities, catalogue
    )


def top_products_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three products by revenue per city and quarter."""
    return products.find_best_sellers(read_bronze(spark, data_dir))


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign ABC classes to products by cumulative revenue share."""
    return products.assign_abc_classes(read_bronze(spark, data_dir))


def product_price_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the range and exact quartiles of each product's unit prices."""
    return products.compute_price_quartiles(read_bronze(spark, data_dir))


def price_volume_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each product's year-over-year revenue change into volume and price effects."""
    return products.compute_price_volume_bridge(read_bronze(spark, data_dir))


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score customers by recency, frequency and monetary value (RFM) for campaign targeting."""
    return customers.compute_rfm_scores(read_bronze(spark, data_dir))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer retention by monthly acquisition cohort."""
    return customers.compute_cohort_retention(read_bronze(spark, data_dir))


def customer_monthly_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active, new, retained, reactivated and lapsed customers per month."""
    return customers.compute_monthly_lifecycle(read_bronze(spark, data_dir))


def repeat_purchase_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise purchase gaps per repeat customer and flag those inactive for longer than their longest gap."""
    return customers.compute_purchase_gaps(read_bronze(spark, data_dir))


def customer_revenue_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the revenue contribution of each customer decile."""
    return customers.compute_revenue_deciles(read_bronze(spark, data_dir))


def product_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the affinity between pairs of products bought together on the same day."""
    return baskets.compute_pair_affinity(read_bronze(spark, data_dir))


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of up to four products as bundle candidates."""
    return baskets.find_product_bundles(read_bronze(spark, data_dir))
