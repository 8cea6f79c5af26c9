"""Tests that layer loads and corrections shuffle few full report rows."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from onblock.operators import screening
from onblock.plans.gold import read_facts
from onblock.plans.layer_corrections import apply_corrections
from onblock.plans.load import build_transform_stages, run_stages
from onblock.schemas import FEED_SCHEMA, RAW_TABLE, REPORTS_SCHEMA
from tests.rows import make_delivery, make_df, report, values

ROWS = 30_000
BYTES_PER_UNIT = {"B": 1, "KiB": 1 << 10, "MiB": 1 << 20}


@pytest.fixture
def shuffled(spark, monkeypatch) -> list[float]:
    """Record the uncompressed size in bytes of each shuffle upstream of a Parquet write."""
    shuffle_sizes = []
    original_write = DataFrameWriter.parquet

    def measure_and_write(writer, path):
        writer._df.toArrow()
        execution = writer._df._jdf.queryExecution()
        plan = spark._jvm.PythonSQLUtils.explainString(execution, "formatted")
        matches = re.findall(r"ShuffleQueryStage .*sizeInBytes=([\d.]+) (\w+)", plan)
        shuffle_sizes.extend(
            float(size) * BYTES_PER_UNIT[unit] for size, unit in matches
        )
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", measure_and_write)
    return shuffle_sizes


def _load(spark, lakehouse) -> None:
    columns = {name: lit(value) for name, value in report().items()}
    raw_df = spark.range(ROWS).withColumns(columns | {"nas_ct": col("id").cast("int")})
    raw_df = raw_df.withColumn("airport", F.hex(col("id") % 200)).to(REPORTS_SCHEMA)
    lakehouse.bronze.publish({RAW_TABLE: raw_df})
    run_stages(build_transform_stages(lakehouse.bronze, lakehouse), lakehouse)


def test_correction_shuffles_only_replaced_reports(
    spark, lakehouse, shuffled, configure
):
    _load(spark, lakehouse)
    shuffled.clear()
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    apply_corrections(
        make_df(spark, [make_delivery(1, "2006-01-01", airport="A")], FEED_SCHEMA),
        lakehouse,
    )
    assert read_facts(lakehouse.gold).count() == ROWS - ROWS // 200 + 1
    assert 0 < sum(shuffled) < 20 * ROWS


@pytest.mark.parametrize("filter_words", [1, 1 << 20])
def test_distinct_and_anti_join_are_exact_at_any_bloom_filter_size(
    spark, monkeypatch, filter_words
):
    monkeypatch.setattr(screening, "_FILTER_WORDS", filter_words)
    minutes_expr = (
        "array(double('-0.0'), 0d, double('NaN'), null, 0.1d, 2d, 3d)[int(id % 7)]"
    )
    df = spark.range(1500).selectExpr(
        "nullif(id % 995, 7) AS key", f"{minutes_expr} AS `a.b`"
    )
    actual_df = screening.screened_distinct(df)
    expected_df = df.distinct()
    assert sorted(map(repr, actual_df.collect())) == sorted(
        map(repr, expected_df.collect())
    )
    for key_type in ("long", "double"):
        keys_df = spark.range(400).select(
            expr("nullif(id * 2, 0)").cast(key_type).alias("key")
        )
        actual_df = screening.bloom_anti_join(df, keys_df)
        expected_df = df.join(keys_df, "key", "anti")
        assert sorted(map(repr, actual_df.collect())) == sorted(
            map(repr, expected_df.collect())
        )


def test_load_shuffles_about_one_hash_per_report(spark, lakehouse, shuffled):
    _load(spark, lakehouse)
    assert read_facts(lakehouse.gold).count() == ROWS
    assert 0 < sum(shuffled) < 50 * ROWS
