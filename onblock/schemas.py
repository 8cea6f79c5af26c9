"""Column groups and the declared schema of every table.

A *report* covers one month of arrivals for one carrier at one airport. A *route* is a
(carrier, airport) pair.
"""

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    IntegralType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The five causes of arrival delay. Each has a flight count and a total of delay minutes.
CAUSES = ["carrier", "weather", "nas", "security", "late_aircraft"]
CAUSE_COUNT_COLUMNS = [f"{cause}_ct" for cause in CAUSES]
CAUSE_MINUTE_COLUMNS = [f"{cause}_delay" for cause in CAUSES]

MONTH_KEY = ["year", "month"]
ROUTE_KEY = ["carrier", "airport"]
REPORT_KEY = [*MONTH_KEY, *ROUTE_KEY]
TEXT_COLUMNS = ["carrier", "carrier_name", "airport", "airport_name"]
COUNT_COLUMNS = [
    "arr_flights",
    "arr_del15",
    *CAUSE_COUNT_COLUMNS,
    "arr_cancelled",
    "arr_diverted",
]
MINUTE_COLUMNS = ["arr_delay", *CAUSE_MINUTE_COLUMNS]
MEASURES = [*COUNT_COLUMNS, *MINUTE_COLUMNS]
REPORT_COLUMNS = [*MONTH_KEY, *TEXT_COLUMNS, *MEASURES]


class SchemaError(ValueError):
    """Raised when an input's columns or types don't match its declared schema."""


def require_no_truncation(
    table: str, target_schema: StructType, source_schema: StructType
) -> None:
    """Raise `SchemaError` if appending to a table would truncate doubles to integers."""
    integer_columns = {
        field.name.lower()
        for field in target_schema
        if isinstance(field.dataType, IntegralType)
    }
    if truncated := sorted(
        integer_columns
        & {field.name for field in source_schema if field.dataType == DoubleType()}
    ):
        raise SchemaError(
            f"{table} has no room for fractions in {', '.join(truncated)}."
        )


def make_fields(data_type: DataType, *names: str) -> list[StructField]:
    """Create a nullable field of the given type for each name."""
    return [StructField(name, data_type) for name in names]


_MONTH_FIELDS = make_fields(IntegerType(), *MONTH_KEY)
_MEASURE_FIELDS = make_fields(IntegerType(), *COUNT_COLUMNS) + make_fields(
    DoubleType(), *MINUTE_COLUMNS
)

REPORTS_SCHEMA = StructType(
    _MONTH_FIELDS + make_fields(StringType(), *TEXT_COLUMNS) + _MEASURE_FIELDS
)
# Some sources prorate a delayed flight across its causes, which produces fractional counts.
FRACTIONAL_REPORTS_SCHEMA = StructType(
    [field for field in REPORTS_SCHEMA if field.name not in MEASURES[1:]]
    + make_fields(DoubleType(), *MEASURES[1:])
)
CLEANED_REPORTS_SCHEMA = StructType(
    REPORTS_SCHEMA.fields + make_fields(DateType(), "date")
)
CARRIER_LOOKUP_SCHEMA = StructType(make_fields(StringType(), "carrier", "carrier_name"))
AIRPORT_LOOKUP_SCHEMA = StructType(
    make_fields(StringType(), "iso_country", "name", "iata_code")
)

BASE_FACTS_SCHEMA = StructType(
    make_fields(LongType(), "flight_id")
    + _MONTH_FIELDS
    + make_fields(LongType(), "airport_id", "carrier_id")
    + _MEASURE_FIELDS
)
FACTS_SCHEMA = StructType(
    BASE_FACTS_SCHEMA.fields
    + make_fields(IntegerType(), "on_time_flag")
    + make_fields(DoubleType(), "total_delay")
    + make_fields(DateType(), "date")
)

FEED_SCHEMA = StructType(
    make_fields(LongType(), "delivery_id")
    + make_fields(TimestampType(), "filed_at", "received_at")
    + make_fields(BooleanType(), "withdrawn")
    + REPORTS_SCHEMA.fields
)
LANDING_LINES_SCHEMA = StructType(
    make_fields(StringType(), "file_name")
    + make_fields(LongType(), "line_no")
    + make_fields(StringType(), "line_text")
)
LANDED_REPORTS_SCHEMA = StructType(
    make_fields(StringType(), "file_name") + REPORTS_SCHEMA.fields
)
QUARANTINED_LINES_SCHEMA = StructType(
    LANDING_LINES_SCHEMA.fields + make_fields(StringType(), "reason")
)


@dataclass(frozen=True)
class Dimension:
    """A star schema dimension: its table, its columns and its code-to-name lookup table."""

    table: str
    id: str
    code: str
    name: str
    lookup: str
    cleaned_lookup: str
    lookup_code: str
    lookup_name: str

    @property
    def schema(self) -> StructType:
        return StructType(
            make_fields(LongType(), self.id)
            + make_fields(StringType(), self.code, self.name)
        )


CARRIER = Dimension(
    table="dim_carrier",
    id="carrier_id",
    code="carrier",
    name="carrier_name",
    lookup="carrier_lookup",
    cleaned_lookup="cleaned_carrier_lookup",
    lookup_code="carrier",
    lookup_name="carrier_name",
)
AIRPORT = Dimension(
    table="dim_airport",
    id="airport_id",
    code="airport",
    name="airport_name",
    lookup="airport_lookup",
    cleaned_lookup="cleaned_airport_lookup",
    lookup_code="iata_code",
    lookup_name="name",
)
DIMENSIONS = (CARRIER, AIRPORT)

RAW_TABLE = "raw_dataset"
CLEANED_TABLE = "cleaned_dataset"
FACT_TABLE = "fact_flight_performance"

LAYER_TABLES = {
    "bronze": {
        RAW_TABLE: REPORTS_SCHEMA,
        CARRIER.lookup: CARRIER_LOOKUP_SCHEMA,
        AIRPORT.lookup: AIRPORT_LOOKUP_SCHEMA,
    },
    "silver": {
        CLEANED_TABLE: CLEANED_REPORTS_SCHEMA,
        CARRIER.cleaned_lookup: CARRIER_LOOKUP_SCHEMA,
        AIRPORT.cleaned_lookup: AIRPORT_LOOKUP_SCHEMA,
    },
    "gold": {
        CARRIER.table: CARRIER.schema,
        AIRPORT.table: AIRPORT.schema,
        FACT_TABLE: FACTS_SCHEMA,
    },
}

# The tables of a data folder, each stored as NAME.parquet.
FOLDER_TABLES = {
    **LAYER_TABLES["bronze"],
    "landing_lines": LANDING_LINES_SCHEMA,
    "report_feed": FEED_SCHEMA,
    "prior_dim_carrier": CARRIER.schema,
    "prior_dim_airport": AIRPORT.schema,
    "prior_fact": BASE_FACTS_SCHEMA,
    **{f"mirror_{table}": schema for table, schema in LAYER_TABLES["bronze"].items()},
}
