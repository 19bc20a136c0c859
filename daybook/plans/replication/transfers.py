"""Store-to-store transfers. Each transfer is atomic: a row count mismatch fails the job."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from daybook.operators.columns import drop_columns, drop_nested, empty_strings_to_null
from daybook.runs import Run, job_run
from daybook.session import run_in_parallel
from daybook.sinks.csv_export import export_csv
from daybook.sinks.stores import open_store
from daybook.sources.catalog import Source, open_source, read_full_table
from daybook.sources.jdbc import Database

PII_COLUMNS = ("mobile_number", "email", "pan_no", "pan_name")


def transfer_without_personal_data(
    spark: SparkSession,
    data_dir: str,
    *,
    tables: Sequence[str] = ("customer_profile",),
    personal_columns: Sequence[str] = PII_COLUMNS,
    source: Database | None = None,
    target: Database | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Transfer tables without their PII columns, converting empty strings to null.

    Nested columns represent separate child tables and are also dropped. Neither PII nor nested
    columns are ever read. Returns the first listed table, read back from the target.
    """

    def sanitize(_: str, df: DataFrame) -> DataFrame:
        return empty_strings_to_null(drop_nested(drop_columns(df, personal_columns)))

    with job_run(spark, "transfer_without_personal_data", output_dir) as run:
        reader = open_source(spark, data_dir, source)
        return _transfer_tables(run, reader, target, tables, sanitize)


def transfer_verbatim(
    spark: SparkSession,
    data_dir: str,
    *,
    tables: Sequence[str] = ("payment_transactions",),
    source: Database | None = None,
    target: Database | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Transfer tables unchanged via a CSV export, which is retained in ``exports/`` for auditing.

    Returns the first listed table, read back from the target.
    """
    with job_run(spark, "transfer_verbatim", output_dir) as run:

        def stage_as_csv(name: str, df: DataFrame) -> DataFrame:
            export = export_csv(df, run.output.child(f"exports/{name}/{run.id}"))
            run.record(
                "exported", table=name, path=export.path, null_marker=export.null_marker
            )
            return export.read(spark)

        return _transfer_tables(
            run, open_source(spark, data_dir, source), target, tables, stage_as_csv
        )


def _transfer_tables(
    run: Run,
    reader: Source,
    target: Database | None,
    tables: Sequence[str],
    transform: Callable[[str, DataFrame], DataFrame],
) -> DataFrame:
    if not tables:
        raise ValueError("Name at least one table to transfer.")
    store = open_store(run.spark, run.tables_dir, target)

    def transfer_table(name: str) -> DataFrame:
        source_df = read_full_table(reader, name)
        expected_rows = source_df.count()
        transformed_df = transform(name, source_df)
        store.create_if_missing(name, transformed_df.schema)
        store.replace(name, transformed_df, expected_rows=expected_rows)
        run.record("transferred", table=name, rows=expected_rows)
        return store.read(name)

    return run_in_parallel(run.spark, transfer_table, dict.fromkeys(tables))[0]
