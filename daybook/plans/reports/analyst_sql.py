"""Ad hoc analyst SQL, run against the warehouse with bound parameters."""

import re
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.defaults import FIRST_DAY, LAST_DAY
from daybook.functions.periods import timestamp_literal
from daybook.operators.columns import quoted
from daybook.sources.warehouse import Warehouse

INSTALLS_BY_SOURCE_SQL = """
SELECT trunc(install_date, 'MONTH') AS month_start, media_source, platform,
       count(DISTINCT device_id) AS devices, count(*) AS install_rows
FROM app_installs
WHERE array_contains(:sources, media_source) AND install_date BETWEEN :first_day AND :last_day
GROUP BY ALL
"""

# The last source shows that parameters are bound as literals, so SQL injection has no effect.
EXAMPLE_PARAMETERS = {
    "sources": [
        "Website",
        "Website-to-App",
        "Landing_Page",
        "referral",
        "x' OR '1'='1",
    ],
    "first_day": FIRST_DAY,
    "last_day": LAST_DAY,
}


def parameterised_sql_report(
    spark: SparkSession,
    data_dir: str,
    *,
    statement: str = INSTALLS_BY_SOURCE_SQL,
    parameters: Mapping[str, object] = EXAMPLE_PARAMETERS,
) -> DataFrame:
    """Run a SQL statement against the warehouse, binding ``:name`` markers to typed values.

    A parameter may be a string, number, boolean, date, datetime or a list of these. Tables
    referenced in the statement are registered as temporary views of the same name. The default
    statement reports monthly installs by source and platform.
    """
    warehouse = Warehouse(spark, data_dir)
    for name in warehouse.table_names():
        if re.search(rf"\b{re.escape(name)}\b", statement, re.IGNORECASE):
            warehouse.read(name).createOrReplaceTempView(quoted(name))
    return spark.sql(
        statement, args={name: _to_literal(value) for name, value in parameters.items()}
    )


def _to_literal(value: object) -> Column:
    if isinstance(value, (list, tuple)):
        return F.array(*map(_to_literal, value))
    return timestamp_literal(value) if isinstance(value, datetime) else F.lit(value)
