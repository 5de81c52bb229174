"""Forecasting, scoring and recommendation models trained on the sales history."""
