"""Warehouse tables and the star schema built from them."""
