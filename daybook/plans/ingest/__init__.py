"""Ingestion jobs for the marketing feeds and spreadsheets in the landing bucket.

Each job reads the ``landed_files`` table, or a directory of files if ``landing_dir`` is given.
"""
