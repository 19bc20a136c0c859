"""Scheduled text reports.

Each report writes its metrics to a table named after the job and its text to ``reports/<job>/``,
both keyed by run date, and returns the metrics. Rerunning a date overwrites both for that date.
"""
