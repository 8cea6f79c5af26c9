"""Schemas and a reader for the corpus tables, each stored as `NAME.parquet` in a data folder."""

from pyspark.sql import DataFrame, SparkSession

CORPUS_TABLES = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
}


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a corpus table using its declared schema."""
    return spark.read.schema(CORPUS_TABLES[table]).parquet(f"{folder}/{table}.parquet")
