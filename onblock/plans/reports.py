"""Spark SQL reporting queries over the star schema.

Queries can reference the views `fact_flight_performance`, `dim_carrier` and `dim_airport`, and may
use named parameters such as `:carrier`.
"""

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame

from onblock.operators.reshape import with_labels, to_long_form, union_all
from onblock.schemas import AIRPORT, CARRIER, CAUSES, LAYER_TABLES, Dimension
from onblock.sources.folder import TableSource

DEFAULT_PARAMETERS = {"carrier": "AA", "first_year": 2000}

_PUNCTUALITY_METRICS_SQL = """
    SUM(arr_del15) AS delayed_flights,
    SUM(arr_flights) AS total_flights,
    try_divide(100D * SUM(arr_del15), SUM(arr_flights)) AS delay_percentage"""


def _render_per_cause(template: str, separator: str) -> str:
    return separator.join(template.format(cause) for cause in CAUSES)


def _build_punctuality_sql(dimension: Dimension) -> str:
    # Pre-aggregate facts to one row per dimension id to avoid skew in the join.
    return f"""
        WITH per_member AS (
            SELECT {dimension.id}, SUM(arr_del15) AS arr_del15, SUM(arr_flights) AS arr_flights
            FROM fact_flight_performance
            GROUP BY ALL
        )
        SELECT {dimension.name}, {_PUNCTUALITY_METRICS_SQL}
        FROM per_member JOIN {dimension.table} USING ({dimension.id})
        GROUP BY ALL
        ORDER BY delay_percentage DESC, {dimension.name}"""


REPORT_QUERIES = {
    "delayed_pct": """
        SELECT try_divide(100D * SUM(arr_del15), SUM(arr_flights)) AS delayed_flight_percentage
        FROM fact_flight_performance""",
    "otp_by_carrier": _build_punctuality_sql(CARRIER),
    "otp_by_airport": _build_punctuality_sql(AIRPORT),
    "monthly_for_carrier": f"""
        SELECT year, month, {_PUNCTUALITY_METRICS_SQL}
        FROM fact_flight_performance
        WHERE carrier_id IN (
            SELECT carrier_id FROM dim_carrier WHERE carrier = upper(trim(:carrier))
        )
        GROUP BY ALL
        ORDER BY year, month""",
    "delay_count_by_cause": f"""
        SELECT {_render_per_cause("SUM({0}_ct) AS {0}_delay_count", ", ")}
        FROM fact_flight_performance""",
    "delay_minutes_by_cause": f"""
        SELECT {_render_per_cause("SUM({0}_delay) AS {0}_delay_minutes", ", ")}
        FROM fact_flight_performance""",
    "avg_delay_per_delayed": """
        SELECT try_divide(SUM(arr_delay), SUM(arr_del15)) AS avg_delay_per_delayed_flight
        FROM fact_flight_performance
        WHERE arr_del15 > 0""",
    "yearly_delay_trend_null_safe": f"""
        SELECT
            year,
            SUM({_render_per_cause("{0}_delay", " + ")}) AS total_delay_minutes,
            SUM({_render_per_cause("bigint({0}_ct)", " + ")}) AS total_delayed_flights,
            round(try_divide({_render_per_cause("SUM({0}_delay)", " + ")}, SUM(arr_del15)), 2)
                AS average_delay_per_delayed_flight
        FROM fact_flight_performance
        WHERE year >= :first_year
        GROUP BY ALL
        ORDER BY year""",
    "cancellations_by_carrier_year": """
        WITH per_member AS (
            SELECT
                carrier_id,
                year,
                SUM(arr_cancelled) AS total_cancellations,
                SUM(arr_diverted) AS total_diversions
            FROM fact_flight_performance
            GROUP BY ALL
        )
        SELECT
            carrier,
            carrier_name,
            year,
            SUM(total_cancellations) AS total_cancellations,
            SUM(total_diversions) AS total_diversions
        FROM per_member JOIN dim_carrier USING (carrier_id)
        GROUP BY ALL
        ORDER BY year, carrier""",
}

_RESULT_KEY_TYPES = {
    "name": "string",
    "carrier": "string",
    "year": "int",
    "month": "int",
}

# Semicolons and comment markers inside quotes are literal text. Hints (/*+ ... */) are preserved.
_QUOTED = r"""'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|`[^`]*`"""
_QUOTED_OR_COMMENT = re.compile(
    rf"(?P<quoted>{_QUOTED})|--[^\n]*|/\*(?!\+).*?\*/", re.DOTALL
)
_STATEMENT = re.compile(rf"(?:{_QUOTED}|[^;])+", re.DOTALL)


def parse_sql_script(script: str, name: str) -> dict[str, str]:
    """Split a SQL script into statements keyed NAME_1, NAME_2, etc., or NAME if there is only one.

    `USE` statements are skipped because the star schema is exposed as unqualified temp views.
    """
    uncommented = _QUOTED_OR_COMMENT.sub(lambda match: match["quoted"] or " ", script)
    statements = [sql.strip() for sql in _STATEMENT.findall(uncommented) if sql.strip()]
    queries = [sql for sql in statements if sql.split()[0].upper() != "USE"]
    if len(queries) == 1:
        return {name: queries[0]}
    return {f"{name}_{index}": sql for index, sql in enumerate(queries, 1)}


def run_report_queries(
    gold: TableSource,
    queries: Mapping[str, str],
    parameters: Mapping[str, object] | None = None,
) -> dict[str, DataFrame]:
    """Register the gold tables from a layer or database as temp views and run each named query."""
    for table in LAYER_TABLES["gold"]:
        df = gold.read(table)
        df.createOrReplaceTempView(table)
    sql_args = {**DEFAULT_PARAMETERS, **(parameters or {})}
    return {
        name: df.sparkSession.sql(sql, args=sql_args) for name, sql in queries.items()
    }


def unpivot_results(results: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot all query results into one table, with a row per query, result row and measure."""

    def unpivot_result(query_name: str) -> DataFrame:
        df = results[query_name].withColumnsRenamed(
            {CARRIER.name: "name", AIRPORT.name: "name"}
        )
        return with_labels(to_long_form(df, _RESULT_KEY_TYPES), question=query_name)

    return union_all(map(unpivot_result, results))
