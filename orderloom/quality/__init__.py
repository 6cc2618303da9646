"""Data quality checks for extracts and for the assumptions the loads rely on."""
