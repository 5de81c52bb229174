"""Data quality reports covering data loss, late arrivals, reporting gaps and outliers."""
