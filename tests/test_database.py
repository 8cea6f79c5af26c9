"""Tests for JDBC sources and sinks, using an embedded database."""

from dataclasses import replace
from types import SimpleNamespace

import pytest

from onblock import inputs
from onblock.plans import reports, silver
from onblock.plans.gold import read_facts
from onblock.schemas import RAW_TABLE
from onblock.sources.folder import DataFolder
from onblock.sources.jdbc import Database, embedded_database
from tests.comparison import assert_same_rows
from tests.failures import stopped_at
from tests.rows import make_df, report, values


@pytest.fixture
def database(spark):
    with embedded_database(spark) as database:
        yield database


@pytest.fixture
def repeat_a_task(monkeypatch):
    """Simulate a Spark task retry by duplicating some rows on the first write to a table."""

    def patch_write(target_table: str) -> list[str]:
        original_write, writes = Database._write, []

        def write_with_duplicates(self, table, df, mode):
            writes.append(table)
            if writes.count(target_table) == 1 and table == target_table:
                df = df.checkpoint()
                original_write(self, table, df.limit(2), mode)
                mode = "append"
            original_write(self, table, df, mode)

        monkeypatch.setattr(Database, "_write", write_with_duplicates)
        return writes

    return patch_write


def test_mirror_preserves_all_values(spark, lakehouse, database, awkward_dir):
    layer = replace(lakehouse.silver, mirror=database)
    for _ in range(2):
        silver.clean(DataFolder(spark, awkward_dir), layer)
    for table in layer.declared_tables:
        assert_same_rows(database.read(table), layer.read(table))


def test_read_partitions_skewed_data_evenly(spark, database):
    database.replace("copies", make_df(spark, [report()] * 800))
    partition_ids_df = database.read("copies").selectExpr(
        "spark_partition_id() AS task"
    )
    partition_sizes_df = partition_ids_df.groupBy("task").count()
    assert len(values(partition_sizes_df, "count")) == database.connections
    assert max(values(partition_sizes_df, "count")) < 200


def test_read_partitions_externally_written_table_evenly_despite_outlier_years(
    spark, database
):
    rows = [
        report(year=year, month=month)
        for year in range(1998, 2006)
        for month in range(1, 13)
    ]
    rows += [report(year=0), report(year=None), report(month=None), report(month=123)]
    database._write("old.reports", make_df(spark, rows), "append")
    assert database.has_table("old.reports") and not database.has_table("reports")
    df = replace(database, schema="old").read("reports")
    assert_same_rows(df, make_df(spark, rows))
    partition_sizes = values(
        df.selectExpr("spark_partition_id() t").groupBy("t").count(), "count"
    )
    assert len(partition_sizes) == database.connections and max(partition_sizes) <= 15


def test_mirror_writes_are_incremental(spark, lakehouse, database, monkeypatch):
    layer = replace(lakehouse.bronze, mirror=database)
    original_write = Database._write
    row_counts = []
    layer.publish(
        {RAW_TABLE: make_df(spark, [report(year=2001)] * 9 + [report(year=2002)] * 9)}
    )

    def count_and_write(self, table, df, mode):
        row_counts.append(df.count())
        original_write(self, table, df, mode)

    monkeypatch.setattr(Database, "_write", count_and_write)
    layer.append(RAW_TABLE, make_df(spark, [report(year=2003)]))
    layer.replace_years(RAW_TABLE, make_df(spark, [report(year=2002, month=5)] * 2))
    assert row_counts == [1, 2]
    assert_same_rows(database.read(RAW_TABLE), layer.read(RAW_TABLE))


def test_mysql_swaps_tables_in_one_statement(spark, monkeypatch):
    monkeypatch.setattr(Database, "has_table", lambda self, table: True)
    database = Database(spark, "jdbc:mysql://db.invalid", schema="s")
    assert database.swap_statements("t") == [
        "DROP TABLE IF EXISTS s.t_previous",
        "RENAME TABLE s.t TO s.t_previous, s.t_next TO s.t",
        "DROP TABLE s.t_previous",
    ]


def test_jdbc_driver_class_is_configurable(spark, database):
    assert not replace(
        database, connector="org.apache.derby.jdbc.EmbeddedDriver"
    ).has_table("t")
    with pytest.raises(ValueError, match="connector class"):
        Database(spark, "jdbc:other://db.invalid").has_table("t")


def test_failed_replace_preserves_existing_table(spark, database):
    database.replace("reports", make_df(spark, [report(month=1)]))
    with stopped_at(Database, "_write", after=True):
        database.replace("reports", make_df(spark, [report(month=2)]))
    assert values(database.read("reports"), "month") == [1]


def test_replace_does_not_duplicate_rows_on_task_retry(spark, database, repeat_a_task):
    writes = repeat_a_task("reports_next")
    database.replace(
        "reports", make_df(spark, [report(month=month) for month in (1, 1, 2)])
    )
    assert values(database.read("reports"), "month") == [1, 1, 2]
    assert len(writes) == 2


def test_append_missing_assigns_rows_to_stable_partitions(spark, database, monkeypatch):
    database.replace("numbers", spark.range(1))
    assignments = []

    def record_partitions(self, table, df, mode):
        partition_ids_df = df.selectExpr("id", "spark_partition_id() AS task")
        assignments.append(set(values(partition_ids_df, "id", "task")))

    monkeypatch.setattr(Database, "_write", record_partitions)
    database.append_missing("numbers", lambda existing_df: spark.range(200))
    database.append_missing(
        "numbers", lambda existing_df: spark.range(200).filter("id % 3 = 0")
    )
    assert assignments[1] < assignments[0]


def test_repr_omits_credentials(spark):
    # Dummy JDBC URL and password for this test.
    database = Database(
        spark, "jdbc:mysql://db.invalid/gold?password=sesame", "user", "sesame"
    )
    assert "sesame" not in repr(database)
    assert database.quoted("year") == "`year`"


def test_embedded_database_rejects_non_local_master():
    cluster_session = SimpleNamespace(sparkContext=SimpleNamespace(master="yarn"))
    with pytest.raises(RuntimeError, match="JDBC address"), embedded_database(
        cluster_session
    ):
        pass
