"""Predefined punctuality queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from onblock import inputs
from onblock.analytics import (
    causes,
    dashboards,
    estimates,
    markets,
    network,
    questions,
    rankings,
    restatements,
    series,
)
from onblock.analytics.identity import group_airport_codes
from onblock.inputs import Source
from onblock.operators.cleaning import to_facts
from onblock.operators.reshape import with_labels, to_long_form, union_all
from onblock.plans.dashboards import publish_dashboards
from onblock.schemas import AIRPORT, CARRIER, MONTH_KEY, REPORT_COLUMNS, TEXT_COLUMNS
from onblock.sources.layers import Lakehouse, create_scratch_lakehouse

_EXTRACT_KEYS = {
    **dict.fromkeys([*TEXT_COLUMNS, "cause"], "string"),
    **dict.fromkeys(MONTH_KEY, "int"),
}


def _write_and_read_gold(table: str, rows: DataFrame) -> DataFrame:
    """Write the rows to a new scratch gold table and read them back."""
    gold = create_scratch_lakehouse(rows.sparkSession).gold
    gold.publish({table: rows})
    return gold.read(table)


def delayed_pct(spark: SparkSession, source: Source) -> DataFrame:
    """Return the percentage of arrivals delayed by 15 minutes or more."""
    return questions.overall_delay_percentage(inputs.fact_measures(spark, source))


def otp_by_carrier(spark: SparkSession, source: Source) -> DataFrame:
    """On-time performance per standard carrier name, worst first."""
    reports, lookup = inputs.reports_and_lookup(spark, source, CARRIER)
    return questions.punctuality_by_name(reports, lookup, CARRIER)


def otp_by_airport(spark: SparkSession, source: Source) -> DataFrame:
    """On-time performance per standard airport name, worst first."""
    reports, lookup = inputs.reports_and_lookup(spark, source, AIRPORT)
    return questions.punctuality_by_name(reports, lookup, AIRPORT)


def monthly_for_carrier(
    spark: SparkSession, source: Source, carrier: str = "AA"
) -> DataFrame:
    """Return monthly on-time performance for one carrier."""
    return questions.carrier_by_month(
        inputs.fact_measures(spark, source, CARRIER), carrier
    )


def delay_count_by_cause(spark: SparkSession, source: Source) -> DataFrame:
    """Return the number of delayed flights attributed to each cause."""
    return questions.flights_by_cause(inputs.fact_measures(spark, source))


def delay_minutes_by_cause(spark: SparkSession, source: Source) -> DataFrame:
    """Return the delay minutes attributed to each cause."""
    return questions.minutes_by_cause(inputs.fact_measures(spark, source))


def avg_delay_per_delayed(spark: SparkSession, source: Source) -> DataFrame:
    """Return the average delay minutes per delayed flight."""
    return questions.minutes_per_delayed_flight(inputs.fact_measures(spark, source))


def yearly_delay_trend(
    spark: SparkSession, source: Source, first_year: int = 2000
) -> DataFrame:
    """Return yearly delay totals and averages from reports with all five causes populated."""
    facts = inputs.fact_measures(spark, source)
    return questions.yearly_trend(facts, first_year, keep_known_causes=False)


def yearly_delay_trend_null_safe(
    spark: SparkSession, source: Source, first_year: int = 2000
) -> DataFrame:
    """Return yearly delay totals, with averages that include every non-null cause."""
    facts = inputs.fact_measures(spark, source)
    return questions.yearly_trend(facts, first_year, keep_known_causes=True)


def cancellations_by_carrier_year(spark: SparkSession, source: Source) -> DataFrame:
    """Return cancelled and diverted flight counts by carrier and year."""
    return questions.cancellations(*inputs.reports_and_lookup(spark, source, CARRIER))


def dashboard_cube(spark: SparkSession, source: Source) -> DataFrame:
    """Build the gold cube of totals by year, carrier and country, including all subtotals."""
    lookup = inputs.lookup(spark, source, AIRPORT)
    cube = dashboards.punctuality_cube(inputs.facts(spark, source), lookup)
    return _write_and_read_gold(dashboards.CUBE_TABLE, cube)


def dashboard_page_extracts(spark: SparkSession, source: Source) -> DataFrame:
    """Return the six gold tables for the on-time and delay-trend dashboard pages in long format."""
    gold = create_scratch_lakehouse(spark).gold
    return union_all(
        with_labels(
            to_long_form(gold.read(table), _EXTRACT_KEYS), page=page, data_set=table
        )
        for page, tables in publish_dashboards(inputs.star(spark, source), gold).items()
        for table in tables
    )


def cause_mix_by_carrier(spark: SparkSession, source: Source) -> DataFrame:
    """Break down each carrier's yearly delays by cause, with shares and the leading cause."""
    return causes.delay_cause_breakdown(inputs.facts(spark, source), "carrier", "year")


def cause_correlation(spark: SparkSession, source: Source) -> DataFrame:
    """Compute correlations between the five delay causes, cancellations and diversions."""
    return causes.disruption_correlations(inputs.facts(spark, source))


def worst_airports_by_year(
    spark: SparkSession, source: Source, min_flights: int = 1000, places: int = 10
) -> DataFrame:
    """Return each year's least punctual airports with at least `min_flights` arrivals."""
    return rankings.worst_airports(inputs.facts(spark, source), min_flights, places)


def carrier_monthly_ranking(spark: SparkSession, source: Source) -> DataFrame:
    """Rank carriers by monthly punctuality, including their previous month's rank."""
    return rankings.rank_carriers_by_month(inputs.facts(spark, source))


def carrier_mix_adjusted(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each carrier's delays with its competitors' for the same airports and months."""
    return rankings.mix_adjusted_delays(inputs.facts(spark, source))


def delay_change_decomposition(spark: SparkSession, source: Source) -> DataFrame:
    """Decompose each carrier's yearly delay rate change into performance and route mix effects."""
    return markets.decompose_yearly_change(inputs.facts(spark, source))


def airport_hub_dominance(spark: SparkSession, source: Source) -> DataFrame:
    """Return the market share and relative punctuality of each airport's largest carrier."""
    return markets.hub_dominance(inputs.facts(spark, source))


def delay_pareto(spark: SparkSession, source: Source) -> DataFrame:
    """Rank routes by delayed flights with a cumulative share, flagging those that make up 80%."""
    return rankings.route_pareto(inputs.facts(spark, source))


def route_rolling_year(spark: SparkSession, source: Source) -> DataFrame:
    """Return each route's punctuality over a rolling 12-month window."""
    return series.rolling_12_month_punctuality(inputs.facts(spark, source))


def airport_year_over_year(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each airport's monthly metrics with the same month of the previous year."""
    return series.year_over_year(inputs.facts(spark, source))


def airport_seasonality(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each airport's delay rate by calendar month with its overall rate."""
    return series.seasonality(inputs.facts(spark, source))


def reporting_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Find gaps where a route stopped reporting and later resumed."""
    return series.reporting_gaps(inputs.facts(spark, source))


def chronic_delay_streaks(
    spark: SparkSession, source: Source, min_months: int = 3
) -> DataFrame:
    """Find consecutive months in which a route's delay rate exceeded the network's."""
    return series.delay_streaks(inputs.facts(spark, source), min_months)


def route_outlier_months(spark: SparkSession, source: Source) -> DataFrame:
    """Find months in which a route's delay rate was an outlier for that route."""
    return series.outlier_months(inputs.facts(spark, source))


def route_delay_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Return each route's delay rate trend in percentage points per year."""
    return series.delay_trends(inputs.facts(spark, source))


def airport_name_history(spark: SparkSession, source: Source) -> DataFrame:
    """Return the version history of each airport's reported name, with validity dates."""
    return series.airport_name_versions(inputs.silver_reports(spark, source))


def feed_as_of_history(spark: SparkSession, source: Source) -> DataFrame:
    """Return snapshots of the feed's monthly totals as of each month end."""
    return restatements.month_end_snapshots(inputs.table(spark, source, "report_feed"))


def feed_correction_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize the frequency, lag and size of each carrier's corrections to initial filings."""
    return restatements.correction_profile(inputs.table(spark, source, "report_feed"))


def approx_delay_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate p50, p90 and p99 minutes per delayed flight, by carrier and overall."""
    return estimates.delay_quantiles(inputs.facts(spark, source))


def approx_route_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct routes and airports by quarter, year and overall from stored sketches."""
    monthly_sketches = estimates.monthly_coverage(inputs.facts(spark, source))
    return estimates.coverage_by_period(
        _write_and_read_gold("monthly_coverage", monthly_sketches)
    )


def stratified_fact_sample(
    spark: SparkSession, source: Source, size: int = 200, seed: int = 0
) -> DataFrame:
    """Return a deterministic, weighted sample of facts, stratified by carrier."""
    if isinstance(source, Lakehouse):
        facts = inputs.facts(spark, source).withColumnRenamed("flight_id", "identity")
    else:
        # Hash before cleaning, which can make distinct reports look identical.
        raw_hash = xxhash64(*REPORT_COLUMNS)
        facts = to_facts(
            inputs.raw_reports(spark, source).withColumn("identity", raw_hash)
        )
    columns = [*MONTH_KEY, "airport", "arr_flights", "arr_delay"]
    return estimates.sample_per_carrier(facts, col("identity"), columns, size, seed)


def airport_identity_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group airport codes that resolve to the same airport through shared names."""
    return group_airport_codes(inputs.raw_reports(spark, source))


def carrier_airport_effects(
    spark: SparkSession, source: Source, iterations: int = 10
) -> DataFrame:
    """Estimate the multiplicative effect of each carrier and airport on delays."""
    return network.delay_effects(inputs.facts(spark, source), iterations)


def network_centrality(
    spark: SparkSession, source: Source, iterations: int = 20
) -> DataFrame:
    """Compute PageRank centrality for each carrier and airport in the route network."""
    return network.centrality(inputs.facts(spark, source), iterations)
