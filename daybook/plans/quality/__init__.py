"""Data quality checks for the customer master, which has no primary key and feeds most reports."""
