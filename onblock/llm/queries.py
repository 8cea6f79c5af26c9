"""Queries that run the corpus operators with production settings on a data folder's tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    transform,
)

from onblock.llm.decontamination import find_contamination
from onblock.llm.html_text import extract_main_text
from onblock.llm.jaccard import similarity_components
from onblock.llm.lexicon_fit import fit_lexicon
from onblock.llm.mixing import mix_sources
from onblock.llm.passages import remove_repeated_passages
from onblock.llm.quality import evaluate_quality
from onblock.llm.secret_scan import BASE_KINDS, scan_secrets
from onblock.llm.sharding import write_shards
from onblock.llm.tables import read_table
from onblock.llm.toxicity import score_toxicity
from onblock.llm.warc import WebArchive
from onblock.sources.scratch import new_scratch_folder

TOXICITY_THRESHOLD = 0.3


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a lexicon fitted on the training split of the labels."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels")
    held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    scored = score_toxicity(docs, fit_lexicon(docs, labels.filter(~held_out)))
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "terms"
    )


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality signals and whether it passes the document and host checks."""
    return evaluate_quality(read_table(spark, folder, "documents"))


def _filter_findings(field: str, *values: str) -> Column:
    return F.filter("findings", lambda finding: finding[field].isin(*values))


def _format_spans(findings: Column) -> Column:
    spans = transform(
        findings, lambda span: concat_ws(":", span.kind, span.start, span.end)
    )
    return array_join(spans, ",")


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's credential spans, counts by kind, and live and example counts."""
    base_kind_names = [kind.name for kind in BASE_KINDS]

    def count_findings(field: str, value: str) -> Column:
        return size(_filter_findings(field, value)).cast("long").alias(f"n_{value}")

    return scan_secrets(read_table(spark, folder, "documents")).select(
        "doc_id",
        *(count_findings("kind", name) for name in base_kind_names),
        sha2(_format_spans(_filter_findings("kind", *base_kind_names)), 256).alias(
            "base_sha256"
        ),
        _format_spans(col("findings")).alias("spans"),
        count_findings("verdict", "live"),
        count_findings("verdict", "example"),
        "findings",
    )


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages of 50 or more words that also appear in an earlier document."""
    return remove_repeated_passages(read_table(spark, folder, "documents")).select(
        "doc_id",
        size("passages").alias("n_passages"),
        "removed_words",
        array_distinct("passages.source_doc_id").alias("source_doc_ids"),
        "passages",
        "text",
    )


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to a WARC archive and read every record back through the index."""
    archive = WebArchive(spark, new_scratch_folder(spark, "archive"))
    archive.write(read_table(spark, folder, "pages"))
    return archive.read_records(archive.index()).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Sample a temperature-weighted mixture of sources that is the same size as the corpus."""
    return mix_sources(
        read_table(spark, folder, "documents"), columns=["doc_id", "source"]
    )


def jaccard_join(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to connected components at 80% Jaccard similarity on five-word shingles."""
    return similarity_components(read_table(spark, folder, "documents"))


def hash_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as shards and return each written document's shard assignment."""
    sharded = write_shards(
        read_table(spark, folder, "documents"), new_scratch_folder(spark, "shards")
    )
    return sharded.select("doc_id", "shard", "hash_prefix", "n_bytes", "shard_bytes")


def decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Find exact and near matches of benchmark items in each document."""
    docs = read_table(spark, folder, "documents")
    benchmark = read_table(spark, folder, "benchmark")
    results = find_contamination(docs, benchmark)
    return results.select(
        "doc_id", "contaminated", size("matches").alias("n_matches"), "matches"
    )


def html_extraction(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each page's main content as plain text."""
    extracted = extract_main_text(read_table(spark, folder, "pages"))
    return extracted.withColumn("n_chars", length("text").cast("long"))
