"""The Silver layer: cleaned sales, their totals, and the jobs that keep both up to date."""
