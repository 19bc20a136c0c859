"""Sinks for job output: tables that tolerate interrupted runs, and CSV exports."""
