"""Ingest CSV files into the bronze layer as they arrive."""

import operator
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit
from pyspark.sql.types import LongType, StringType, StructType

from onblock.functions.measures import total
from onblock.operators.landing import DeliveredFiles, sifted_records
from onblock.schemas import LANDED_REPORTS_SCHEMA, QUARANTINED_LINES_SCHEMA, make_fields
from onblock.session import run_concurrently
from onblock.sources.csv_files import read_splits
from onblock.sources.tables import BatchTable
from onblock.streaming.job import StreamingJob

_RECEIPT_SCHEMA = StructType(
    make_fields(StringType(), "file_name") + make_fields(LongType(), "lines")
)


class LandingIngest(StreamingJob):
    """Parses files from `landing_stream`, quarantines malformed records and logs each file."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.reports = BatchTable(spark, f"{folder}/reports", LANDED_REPORTS_SCHEMA)
        self.quarantine = BatchTable(
            spark, f"{folder}/quarantine", QUARANTINED_LINES_SCHEMA
        )
        self.receipts = BatchTable(spark, f"{folder}/receipts", _RECEIPT_SCHEMA)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        if not (listing := batch_df.collect()):
            return
        splits = read_splits(
            self.spark, listing[0].inbox, [file.path for file in listing]
        )
        files = DeliveredFiles.from_splits(splits)
        receipts = files.blocks.groupBy("file_name").agg(F.sum("lines").alias("lines"))
        tables = [self.reports, self.quarantine, self.receipts]
        with sifted_records(files) as (accepted_df, rejected_df):
            write_tasks = [
                partial(table.add, df, batch_id)
                for table, df in zip(
                    tables, [accepted_df, rejected_df, receipts], strict=True
                )
            ]
            run_concurrently(self.spark, operator.call, write_tasks)

    def read(self) -> DataFrame:
        """Return accepted and rejected record counts and total accepted flights per file."""
        accepted_df = self.reports.read().withColumn("accepted", lit(1))
        return (
            self.receipts.read()
            .unionByName(accepted_df, allowMissingColumns=True)
            .unionByName(self.quarantine.read(), allowMissingColumns=True)
            .groupBy("file_name")
            .agg(
                count("accepted").alias("accepted"),
                count("reason").alias("rejected"),
                total("arr_flights").alias("total_flights"),
            )
        )
