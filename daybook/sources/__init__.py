"""Data sources: warehouse tables, relational databases and landed JSON and CSV files."""
