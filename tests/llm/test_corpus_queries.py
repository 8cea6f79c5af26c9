"""End-to-end tests for the corpus queries and pipeline on complete datasets."""

import hashlib
import html
import re
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import inline

import corpus_pipeline
from onblock.llm import queries
from onblock.llm.tables import CORPUS_TABLES
from onblock.sources.scratch import materialize
from tests.llm import brute_force
from tests.llm.corpus import collect_by_id, documents, edited, random_words
from tests.rows import values

QUERIES = [
    queries.toxicity,
    queries.quality_rules,
    queries.secret_scan,
    queries.substring_dedup,
    queries.warc_round_trip,
    queries.source_mixture,
    queries.jaccard_join,
    queries.hash_shards,
    queries.decontamination,
    queries.html_extraction,
    corpus_pipeline.run,
]


def _read_column_by_id(data_dir: str, table_name: str, column: str) -> dict:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(
        zip(table.column(0).to_pylist(), table[column].to_pylist(), strict=True)
    )


@pytest.fixture(scope="module")
def texts(typical_dir) -> dict[int, str]:
    return _read_column_by_id(typical_dir, "documents", "text")


def test_toxicity_has_high_f1_on_held_out_labels(spark, large_dir):
    scored = collect_by_id(queries.toxicity(spark, large_dir))
    labels = _read_column_by_id(large_dir, "labels", "toxic")
    confusion = Counter(
        (labels[n], scored[n].predicted) for n in labels if scored[n].held_out
    )
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[0, 1] + confusion[1, 0])
        > 0.9
    )


def test_quality_rules_match_brute_force_and_agree_with_labels(
    spark, typical_dir, texts
):
    actual = collect_by_id(queries.quality_rules(spark, typical_dir))
    for doc_id, text in texts.items():
        assert (
            brute_force.quality_signals(text).items() <= actual[doc_id].asDict().items()
        )
    labels = _read_column_by_id(typical_dir, "labels", "quality")
    correct = [
        actual[n].kept == bool(labels[n]) for n in labels if actual[n].n_words >= 50
    ]
    assert sum(correct) > 0.9 * len(correct)


def test_secret_scan(spark, typical_dir, texts):
    scanned = collect_by_id(queries.secret_scan(spark, typical_dir))
    for doc_id, text in texts.items():
        spans, row = brute_force.base_secrets(text), scanned[doc_id]
        serialized, kinds = ",".join(":".join(map(str, s)) for s in spans), [
            s[0] for s in spans
        ]
        assert row.base_sha256 == hashlib.sha256(serialized.encode()).hexdigest()
        assert all(
            row[f"n_{kind}"] == kinds.count(kind)
            for kind in ("assign", "access", "hex")
        )
        assert set(filter(None, serialized.split(","))) <= set(row.spans.split(","))


def test_substring_dedup_removes_exact_duplicates_and_keeps_unique_text(
    spark, typical_dir, texts
):
    actual = collect_by_id(queries.substring_dedup(spark, typical_dir))
    for doc_id, offsets in brute_force.find_exact_duplicate_words(texts, 50).items():
        spans = [
            range(passage.start, passage.end) for passage in actual[doc_id].passages
        ]
        assert all(any(offset in span for span in spans) for offset in offsets)
    shared_offsets = brute_force.find_exact_duplicate_words(texts, 5)
    assert all(
        len(shared_offsets[n]) >= 35
        for n, row in actual.items()
        if row.text != texts[n]
    )


def test_warc_round_trip(spark, typical_dir):
    records = collect_by_id(queries.warc_round_trip(spark, typical_dir))
    expected = brute_force.archive_records(
        _read_column_by_id(typical_dir, "pages", "html")
    )
    assert {page_id: row[:5] for page_id, row in records.items()} == expected


def test_jaccard_join(spark, typical_dir, texts):
    assert collect_by_id(
        queries.jaccard_join(spark, typical_dir)
    ) == brute_force.connected_components(texts)


def test_decontamination_finds_every_verbatim_item(spark, typical_dir, texts):
    items = _read_column_by_id(typical_dir, "benchmark", "text")
    matches_df = queries.decontamination(spark, typical_dir).select(
        "doc_id", inline("matches")
    )
    verbatim = {
        (n, item) for n, text in texts.items() for item in items if items[item] in text
    }
    assert verbatim and verbatim <= set(
        values(matches_df.filter("edits = 0"), "doc_id", "item_id")
    )


def test_html_extraction_returns_article_text_for_each_page(spark, typical_dir):
    extracted = collect_by_id(queries.html_extraction(spark, typical_dir))
    for page_id, source in _read_column_by_id(typical_dir, "pages", "html").items():
        article = source.partition("<article>")[2].partition("</article>")[0]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        assert extracted[page_id][2:] == (text, len(text))


def test_empty_tables_return_empty_results(spark, tmp_path):
    for name, schema in CORPUS_TABLES.items():
        spark.createDataFrame([], schema).coalesce(1).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    with ThreadPoolExecutor(6) as pool:
        results = pool.map(lambda query: query(spark, str(tmp_path)).collect(), QUERIES)
    assert list(results) == [[]] * len(QUERIES)


def test_each_pipeline_stage_takes_effect(spark, small_dir):
    item = next(iter(_read_column_by_id(small_dir, "benchmark", "text").values()))
    rows = [(n, random_words(n, 100), "large" if n < 40 else None) for n in range(44)]
    rows += [(50, "too short"), (51, None), (0, random_words(0, 100), "large")]
    rows += [
        (52, edited(random_words(1, 100), [9])),
        (53, [*random_words(53, 100), item]),
    ]
    docs_df, doc_ids = documents(spark, rows), {}
    columns = docs_df.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = materialize(stage(spark, docs_df, small_dir))
        doc_ids[name] = values(docs_df, "doc_id")
    assert doc_ids["quality_rules"] == [0, *range(44), 52, 53]
    assert doc_ids["near_duplicates"] == [*range(44), 53]
    assert doc_ids["decontamination"] == list(range(44))
    assert (
        len(set(doc_ids["source_mixing"])) < 44
        and doc_ids["source_mixing"].count(43) > 1
    )
    assert (
        doc_ids["sharding"] == doc_ids["source_mixing"] and "shard" in docs_df.columns
    )
