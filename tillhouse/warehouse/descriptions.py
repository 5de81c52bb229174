"""Descriptions of the warehouse tables and columns, stored as metadata for display in catalog browsers."""

from tillhouse.sources.catalog import RelationDescription

_COLUMN_DESCRIPTIONS = {
    "order_id": "The transaction, which is for one product. A sound build has it once and never null.",
    "customer_id": "The buyer's account; null for guests.",
    "product": "The product's name, as delivered.",
    "city": "The place of sale, in upper case.",
    "amount": "The price of one unit.",
    "quantity": "The number of units, at least 1.",
    "order_date": "The day of sale.",
    "total_value": "The unit price times the quantity, rounded half up to cents.",
    "order_size": "single for one unit, medium for two or three, bulk for more.",
    "total_revenue": "The sum of the sales' values.",
    "avg_price": "The mean unit price per transaction, not weighted by quantity.",
    "total_quantity": "The number of units sold.",
    "order_count": "The number of sales that have an order id.",
    "city_id": "The key of dim_city. It is null in the facts of sales without a city.",
    "city_name": "The place of sale, in upper case.",
    "product_id": "The key of dim_product. It is null in the facts of sales without a product.",
    "product_name": "The product's name, as delivered.",
    "date_id": "The key of dim_date. It is null in the facts of sales without a date.",
    "year": "The calendar year.",
    "month": "The month of the year, from 1.",
    "day": "The day of the month, from 1.",
    "day_of_week": "The weekday's English name.",
}

_RELATION_DESCRIPTIONS = {
    "sales_clean": "Every sale with a positive price and quantity, as Silver has it. The order date is still text.",
    "sales_aggregated": "Revenue, average price, units and orders for each city and product.",
    "stg_sales": "The clean sales with a true order date. All models are built from this view.",
    "dim_city": "One row for each city with a sale. Keys follow the order of names and may shift in a rebuild.",
    "dim_product": "One row for each product with a sale, with its average price.",
    "dim_date": "One row for each day with a sale, with its parts.",
    "fact_sales": "One row for each sale, with its measures and the keys of its city, product and day.",
}


def get_relation_description(relation: str) -> RelationDescription:
    """Return the relation and column descriptions, or an empty description if the relation is not listed."""
    return (
        RelationDescription(_RELATION_DESCRIPTIONS[relation], _COLUMN_DESCRIPTIONS)
        if relation in _RELATION_DESCRIPTIONS
        else RelationDescription()
    )
