"""Full-refresh replication jobs. A failure in one table does not block the others."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.operators.columns import (
    stringify_columns,
    nested_to_json,
    quoted,
    rename_columns,
    with_underscores,
    without_separators,
)
from daybook.operators.frames import empty_frame, literal_frame, union_by_name
from daybook.operators.latest import latest_per_key
from daybook.operators.profiling import column_profile
from daybook.runs import Run, job_run
from daybook.session import run_in_parallel
from daybook.sinks.relational import (
    DEFAULT_BATCH_ROWS,
    to_sql_type,
    build_create_table_sql,
)
from daybook.sinks.stores import open_store
from daybook.sources.catalog import open_source, read_full_table
from daybook.sources.csv_feeds import EXPORT_HEADERS, LandedExports
from daybook.sources.jdbc import Database, JdbcSource, sql_identifier
from daybook.sources.landing import deliveries

NIGHTLY_TABLES = (
    "calendar_bookings",
    "user_roles",
    "payment_transactions",
    "document_uploads",
    "email_log",
    "score_master",
)
INSURANCE_TABLES = ("policy_evaluation", "term_plans", "rider_terms")
SERVED_TABLES = ("customer_master", "customer_profile", "payment_transactions")

_AUDIT_KEY_SCHEMA = "table_name string, ordinal int, column_name string"
_AUDIT_COUNTS_SCHEMA = "row_count bigint, filled bigint"


def replicate_full_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    tables: Sequence[str] = NIGHTLY_TABLES,
    source: Database | None = None,
    target: Database | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Fully refresh the given tables, removing separators from their column names.

    Returns an audit with one row per column. A table that failed to copy gets a single row
    with ``loaded`` set to false.
    """
    with job_run(spark, "replicate_full_refresh", output_dir) as run:
        reader = open_source(spark, data_dir, source)
        store = open_store(spark, run.tables_dir, target)

        def copy_table(name: str) -> DataFrame:
            store.replace(
                name, rename_columns(read_full_table(reader, name), without_separators)
            )
            return column_profile(store.read(name))

        profiles = _copy_tables(run, tables, copy_table)
        return _build_audit_with_missing_tables(
            spark, profiles, tables, _AUDIT_COUNTS_SCHEMA
        )


def replicate_allowlisted(
    spark: SparkSession,
    data_dir: str,
    *,
    allow_list: Sequence[str] = INSURANCE_TABLES,
    headers: Mapping[str, str] = EXPORT_HEADERS,
    source: Database | None = None,
    target: Database | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Copy allowlisted tables from the catalog, replacing spaces in column names with underscores.

    The catalog is the ``source`` database if given, otherwise the landed CSV feeds, whose header
    lines ``headers`` extends or overrides. Returns an audit that includes distinct counts per
    column. A missing allowlisted table gets a single row with ``loaded`` set to false.
    """
    with job_run(spark, "replicate_allowlisted", output_dir) as run:
        if source:
            reader = JdbcSource(spark, source)
        else:
            reader = LandedExports(
                deliveries(spark, data_dir), {**EXPORT_HEADERS, **headers}
            )
        store = open_store(spark, run.tables_dir, target)
        source_tables = reader.table_names()

        def copy_table(name: str) -> DataFrame:
            if name not in source_tables:
                raise LookupError(f"The source's catalog has no table {name}.")
            df = rename_columns(read_full_table(reader, name), with_underscores)
            store.replace(name, nested_to_json(df))
            return column_profile(store.read(name), distinct_values=True)

        profiles = _copy_tables(run, allow_list, copy_table)
        stats_schema = f"{_AUDIT_COUNTS_SCHEMA}, distinct_values bigint"
        return _build_audit_with_missing_tables(
            spark, profiles, allow_list, stats_schema
        )


def serving_store_load(
    spark: SparkSession,
    data_dir: str,
    *,
    tables: Sequence[str] = SERVED_TABLES,
    batch_rows: int = DEFAULT_BATCH_ROWS,
    source: Database | None = None,
    target: Database | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Load warehouse tables into the serving store, creating any that do not exist.

    Each table's DDL is written to ``definitions/<table>.sql``. A table that fails keeps its
    existing rows, raises an alert and can be retried on its own. Returns the loaded tables'
    columns with their target types and the counts read back from the store.
    """
    with job_run(spark, "serving_store_load", output_dir) as run:
        reader = open_source(spark, data_dir, source)
        store = open_store(spark, run.tables_dir, target)

        def copy_table(name: str) -> DataFrame:
            df = nested_to_json(read_full_table(reader, name))
            ddl = build_create_table_sql(sql_identifier(name), df.schema)
            run.output.write_text(f"definitions/{name}.sql", f"{ddl};\n")
            store.replace(name, df, batch_rows=batch_rows)
            sql_types = F.lit([to_sql_type(field.dataType) for field in df.schema])
            profile_df = column_profile(
                store.read(name).select(*map(quoted, df.columns))
            )
            return profile_df.withColumn(
                "target_type", F.element_at(sql_types, F.col("ordinal"))
            )

        return _build_audit(
            spark,
            _copy_tables(run, tables, copy_table),
            f"target_type string, {_AUDIT_COUNTS_SCHEMA}",
        )


def weekly_text_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str = "customer_data",
    chunk_rows: int = 10_000,
    key: str | None = "id",
    version_column: str = "last_updated_at",
    source: Database | None = None,
    target: Database | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Rebuild ``<table>_weekly`` with all columns as strings, writing in batches of bounded size.

    If ``key`` is set, deduplicates to the latest version per key. Returns the replica.
    """
    with job_run(spark, "weekly_text_refresh", output_dir) as run:
        df = read_full_table(open_source(spark, data_dir, source), table)
        if key:
            df = latest_per_key(df, [key], [version_column])
        store = open_store(spark, run.tables_dir, target)
        target_name = f"{table}_weekly"
        store.replace(target_name, stringify_columns(df), batch_rows=chunk_rows)
        replica_df = store.read(target_name)
        run.record(
            "replaced",
            table=target_name,
            rows=replica_df.count(),
            columns=len(replica_df.columns),
        )
        return replica_df


def _copy_tables(
    run: Run, table_names: Sequence[str], copy_table: Callable[[str], DataFrame]
) -> dict[str, DataFrame]:
    """Copy the tables in parallel and return the column profile of each successful copy."""
    expected_tables = list(dict.fromkeys(table_names))
    results = run_in_parallel(
        run.spark,
        lambda name: run.attempt(name, lambda: copy_table(name)),
        expected_tables,
    )
    profiles = {
        name: profile_df
        for name, profile_df in zip(expected_tables, results)
        if profile_df is not None
    }
    run.record("copied", loaded=len(profiles), expected=len(expected_tables))
    if missing_tables := [name for name in expected_tables if name not in profiles]:
        run.alert("fewer tables loaded than expected", missing=missing_tables)
    return profiles


def _build_audit(
    spark: SparkSession, profiles: Mapping[str, DataFrame], stats_schema: str
) -> DataFrame:
    audit_dfs = [
        profile_df.withColumn("table_name", F.lit(name))
        for name, profile_df in profiles.items()
    ]
    return union_by_name(
        [empty_frame(spark, f"{_AUDIT_KEY_SCHEMA}, {stats_schema}"), *audit_dfs]
    )


def _build_audit_with_missing_tables(
    spark: SparkSession,
    profiles: Mapping[str, DataFrame],
    expected_tables: Sequence[str],
    stats_schema: str,
) -> DataFrame:
    missing_rows = [
        {"table_name": name, "ordinal": 0, "loaded": False}
        for name in dict.fromkeys(expected_tables)
        if name not in profiles
    ]
    loaded_df = _build_audit(spark, profiles, stats_schema).withColumn(
        "loaded", F.lit(True)
    )
    missing_df = literal_frame(
        spark, missing_rows, "table_name string, ordinal int, loaded boolean"
    )
    return union_by_name([loaded_df, missing_df])
