"""Daybook: Spark jobs for reporting, feed ingestion and table replication in a financial-advice app.

Every job is a function ``job(spark, data_dir, **settings)`` that returns a DataFrame.
``daybook.jobs`` discovers them and ``python -m daybook`` runs them.
"""
