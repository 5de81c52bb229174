"""The data quality gate for Bronze, and jobs that diagnose and work around its failures."""
