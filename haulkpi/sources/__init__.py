"""Readers and writers for input tables, the paginated API, the warehouse and CSV reports."""
