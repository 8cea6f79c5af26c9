"""Clean incoming reports and write them to the silver layer."""

from pyspark.sql import DataFrame, SparkSession

from onblock.operators.cleaning import standardize_reports
from onblock.operators.versions import is_live
from onblock.schemas import CLEANED_REPORTS_SCHEMA, CLEANED_TABLE, REPORT_COLUMNS
from onblock.sources.tables import BatchTable
from onblock.streaming.job import StreamingJob
from onblock.streaming.state import deduplicate_stream


class SilverCleaning(StreamingJob):
    """Appends valid reports from `feed_stream`, deduplicated across all batches."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.reports = BatchTable(
            spark, f"{folder}/{CLEANED_TABLE}", CLEANED_REPORTS_SCHEMA
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return standardize_reports(
            deduplicate_stream(stream_df.filter(is_live()).select(*REPORT_COLUMNS))
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.reports.add(batch_df, batch_id)

    def read(self) -> DataFrame:
        return self.reports.read()
