"""Airport entity resolution: group codes that are transitively linked by shared names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from onblock.operators.cleaning import standardize_text
from onblock.operators.components import find_connected_components
from onblock.operators.skew import lookup_join
from onblock.sources.scratch import materialize


def group_airport_codes(raw_reports: DataFrame) -> DataFrame:
    """Map each standardized airport code to its connected component's smallest code and size."""
    standardized = standardize_text(raw_reports.select("airport", "airport_name"))
    code_name_pairs = materialize(standardized.filter(col("airport") != "").distinct())
    named_airports = code_name_pairs.filter(col("airport_name") != "")
    min_codes = named_airports.groupBy("airport_name").agg(
        F.min("airport").alias("first_code")
    )
    edges = lookup_join(named_airports, min_codes, "airport_name").select(
        "airport", "first_code"
    )
    components = find_connected_components(edges).withColumnRenamed("node", "airport")

    members = (
        code_name_pairs.select("airport")
        .distinct()
        .join(components, "airport", "left")
        .select("airport", coalesce("parent", "airport").alias("group_code"))
    )
    child_counts = components.groupBy(col("parent").alias("group_code")).count()
    group_size = (coalesce("count", lit(0)) + 1).alias("group_size")
    members_with_counts = lookup_join(members, child_counts, "group_code", "left")
    return members_with_counts.select("airport", "group_code", group_size)
