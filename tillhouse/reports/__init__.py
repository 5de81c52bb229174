"""Business reports on revenue, products, customers and baskets."""
