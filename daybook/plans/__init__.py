"""Batch jobs, grouped by purpose.

Jobs that can be expressed in plain SQL have a reference query, ``<job name>.sql``, next to their
code. It targets DuckDB with the default settings, and the tests compare the job's output to it.
"""
