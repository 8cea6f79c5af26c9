"""Training corpus pipeline: filter, deduplicate, decontaminate, mix and shard raw documents.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages
except the last preserve the input columns. See the operator docstrings for how nulls, empty text
and duplicate rows are handled. Empty input produces empty output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from onblock.llm.decontamination import drop_contaminated
from onblock.llm.jaccard import drop_near_duplicates
from onblock.llm.mixing import sample_mixture
from onblock.llm.quality import drop_low_quality
from onblock.llm.sharding import write_shards
from onblock.llm.tables import read_table
from onblock.sources.scratch import materialize_last, new_scratch_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule or come from a rejected host."""
    return drop_low_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest ID per cluster."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in `sf_dir`."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones, returning one row per sampled copy."""
    return sample_mixture(docs)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write size-limited shards to the shared scratch directory and return their rows."""
    return write_shards(docs, new_scratch_folder(spark, "shards"))


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("source_mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_last(partial(stage, spark, docs, sf_dir))
    return docs
