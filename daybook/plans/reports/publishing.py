"""Compute a report's metrics in one Spark plan, write them to a table and render them as text."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from datetime import date
from string import Formatter

from pyspark.sql import DataFrame

from daybook.operators.frames import empty_frame, combine_single_rows
from daybook.runs import Run, format_error
from daybook.session import materialize

Metrics = Mapping[str, Callable[[], DataFrame]]

SEPARATOR_LINE = "-" * 30
NULL_PLACEHOLDER = "NA"


def write_metrics(run: Run, run_date: date, metrics_df: DataFrame) -> DataFrame:
    """Write the metrics to the report's table and return the stored rows."""
    table = run.table(run.job)
    table.put(str(run_date), metrics_df)
    return table.read([str(run_date)]).select(*metrics_df.columns)


def write_metrics_best_effort(
    run: Run,
    run_date: date,
    metric_builders: Metrics,
    finalize: Callable[[DataFrame], DataFrame],
    fallbacks: Mapping[str, Metrics] | None = None,
    by: str | None = None,
) -> DataFrame:
    """Write a single-row report in which failed metrics are null and trigger an alert.

    ``metric_builders`` maps each metric group's DDL schema to a function that builds its DataFrame,
    and ``finalize`` derives the report from the combined row. All groups run in one plan to share
    common work. Only if that fails is each run separately to isolate the failures. If a failed
    group has ``fallbacks``, those smaller groups are tried instead. If ``by`` names a string column
    present in every group, the report has one row per value of that column.
    """
    keys = [by] if by else []
    empty_df = empty_frame(
        run.spark, ", ".join([*(f"{key} string" for key in keys), *metric_builders])
    )

    def combine_and_write(metric_dfs: Iterable[DataFrame]) -> DataFrame:
        return write_metrics(
            run, run_date, finalize(combine_single_rows([empty_df, *metric_dfs], keys))
        )

    def compute_separately(
        builders: Metrics, alert: bool = True
    ) -> Iterator[DataFrame]:
        for schema, build in builders.items():
            metric_names = ", ".join(column.split()[0] for column in schema.split(","))
            metric_df = run.attempt(
                metric_names, lambda: materialize(build(), "metric"), alert=alert
            )
            if metric_df is None:
                # The failed group's alert already lists the metrics in its fallbacks.
                yield from compute_separately(
                    (fallbacks or {}).get(schema, {}), alert=False
                )
            else:
                yield metric_df

    try:
        return combine_and_write(build() for build in metric_builders.values())
    except Exception as error:
        run.record("computing the metrics one by one", error=format_error(error))
    return combine_and_write(compute_separately(metric_builders))


def render(template: str, **values: object) -> str:
    """Render a template. Nulls show as NA, ``{rule}`` is a separator, ``{share:%}`` adds a unit."""
    return _MetricFormatter().format(template, rule=SEPARATOR_LINE, **values)


class _MetricFormatter(Formatter):
    def format_field(self, value: object, format_spec: str) -> str:
        if value is None:
            return NULL_PLACEHOLDER
        if isinstance(value, float) and value.is_integer():
            value = int(value)
        return f"{value}{format_spec}"
