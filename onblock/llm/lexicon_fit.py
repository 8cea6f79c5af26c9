"""Learn a toxicity lexicon, in any language, from labelled documents.

Spark computes the document frequency and word-form count of each word and stem in toxic and
non-toxic documents. Terms significantly associated with the toxic class by either count become
candidates, so a stem can qualify from a few documents that contain many of its inflections. The
weights are then fitted jointly, so a word that only co-occurs with insults is explained away.
"""

from collections import Counter
from collections.abc import Sequence
from functools import cache, partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    count_if,
    greatest,
    lit,
    log,
    when,
    xxhash64,
)

from onblock.llm.batches import Columns, Records, map_slices, to_strings
from onblock.llm.documents import select_id_and_text
from onblock.llm.folding import fold
from onblock.llm.toxicity import ALLOWLISTED_PHRASES, Lexicon, compute_length_norm
from onblock.sources.scratch import materialize, short_lived_steps

_COUNT_COLUMNS = ("documents", "toxic", "forms", "toxic_forms")
_STEM_LENGTHS = range(4, 11)
_MAX_WORD_LENGTH = 60
_MIN_LOG_LIKELIHOOD_RATIO = 6.0
# Fitting stores one 20-byte entry per candidate term per toxic document in the sample.
_MAX_ENTRIES = 4_000_000
_ITERATIONS = 60
# A term must explain more than this many toxic documents to get any weight from the joint fit.
_MIN_ATTRIBUTED_DOCUMENTS = 0.5
_PRIOR_EXPOSURE = 0.1
_MIN_WEIGHT = 0.01


def _training_sample(
    docs: DataFrame, labels: DataFrame, max_documents: int
) -> DataFrame:
    valid_labels = labels.filter(col("doc_id").isNotNull() & col("toxic").isNotNull())
    sampled_labels = (
        valid_labels.groupBy("doc_id")
        .agg(bool_or(col("toxic").cast("boolean")).alias("toxic"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_documents)
    )
    labelled = select_id_and_text(docs).join(broadcast(sampled_labels), "doc_id")
    return labelled.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))


def _count_terms(batch: pa.RecordBatch) -> Columns:
    @cache
    def extract_terms(word: str) -> list[str]:
        stems = [f"{word[:length]}*" for length in _STEM_LENGTHS if length <= len(word)]
        return [word, *stems] if len(word) <= _MAX_WORD_LENGTH else stems

    counts = {name: Counter() for name in _COUNT_COLUMNS}
    for text, is_toxic in zip(to_strings(batch["text"]), batch["toxic"].to_pylist()):
        doc_terms = list(
            chain.from_iterable(map(extract_terms, set(fold(text).split())))
        )
        counts["documents"].update(set(doc_terms))
        counts["forms"].update(doc_terms)
        if is_toxic:
            counts["toxic"].update(set(doc_terms))
            counts["toxic_forms"].update(doc_terms)
    terms = list(counts["documents"])
    columns = {
        name: [count.get(term, 0) for term in terms] for name, count in counts.items()
    }
    return {"term": terms, **columns}


def _drop_redundant_stems(term_counts: list[Row]) -> list[Row]:
    """Drop each stem that has the same document frequency as a longer term it is a prefix of.

    There is no evidence for its other matches: a stem "tras*" from "trash" would match "traslado".
    """
    redundant = {
        (f"{row.term[:length]}*", row.documents)
        for row in term_counts
        for length in _STEM_LENGTHS
        if row.term[length:] != "*"
    }
    return [row for row in term_counts if (row.term, row.documents) not in redundant]


def _log_likelihood_ratio(total_col: str, toxic_col: str, base_rate: float) -> Column:
    """Return the log-likelihood ratio if the toxic rate exceeds the base rate, otherwise null."""

    def llr_term(count: Column, expected_rate: float) -> Column:
        return coalesce(count * log(count / (col(total_col) * expected_rate)), lit(0.0))

    llr = llr_term(col(toxic_col), base_rate) + llr_term(
        col(total_col) - col(toxic_col), 1 - base_rate
    )
    return when(col(toxic_col) > col(total_col) * base_rate, llr)


def _select_candidate_terms(
    sample: DataFrame, base_rate: float, max_terms: int
) -> list[str]:
    max_llr = greatest(
        _log_likelihood_ratio("documents", "toxic", base_rate),
        _log_likelihood_ratio("forms", "toxic_forms", base_rate),
    )
    schema = ", ".join(["term string", *(f"{name} long" for name in _COUNT_COLUMNS)])
    top_terms = _drop_redundant_stems(
        map_slices(sample, _count_terms, schema)
        .groupBy("term")
        .agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))
        .filter(max_llr >= _MIN_LOG_LIKELIHOOD_RATIO)
        .orderBy(max_llr.desc(), "term")
        .take(max_terms)
    )
    cumulative_entries = np.cumsum([row.toxic for row in top_terms])
    return [
        row.term
        for row, total in zip(top_terms, cumulative_entries)
        if total <= _MAX_ENTRIES
    ]


def _exposures(candidates: Lexicon, batch: pa.RecordBatch) -> Records:
    rows = zip(
        batch["doc_id"].to_pylist(),
        batch["toxic"].to_pylist(),
        to_strings(batch["text"]),
    )
    records = []
    for doc_id, is_toxic, text in rows:
        normalized_text = fold(text)
        length_norm = compute_length_norm(normalized_text)
        records += (
            {
                "doc_id": doc_id,
                "toxic": is_toxic,
                "term": term_id,
                "exposure": count / length_norm,
            }
            for term_id, count in candidates.hits(normalized_text).items()
        )
    return records


def _fit_weights(
    entries: pa.Table, terms: list[str], n_documents: int, n_toxic: int
) -> tuple[np.ndarray, float]:
    """Fit the term weights and background rate by expectation-maximisation.

    Each iteration attributes every toxic document to its terms, then re-estimates the weights.
    """
    doc_ids, is_toxic, term_ids, exposure = (
        column.to_numpy() for column in entries.columns
    )
    total_exposure = np.bincount(term_ids, exposure, len(terms))
    toxic_ids, doc_idx = np.unique(doc_ids[is_toxic], return_inverse=True)
    term_ids = term_ids[is_toxic]
    exposure = exposure[is_toxic]

    # Set a weight floor for words that are common in toxic texts and absent from others, even if
    # they are never the only explanation for a toxic label.
    toxic_exposure = np.bincount(term_ids, exposure, len(terms))
    is_word = np.array([not term.endswith("*") for term in terms], bool)
    weight_floor = (
        is_word
        * (
            toxic_exposure
            / (toxic_exposure + 10 * (total_exposure - toxic_exposure) + 2)
        )
        ** 2
    )

    weights = np.full(len(terms), 0.1)
    background = 0.01
    for iteration in range(_ITERATIONS):
        doc_rates = background + np.bincount(
            doc_idx, exposure * weights[term_ids], len(toxic_ids)
        )
        inverse_probs = -1 / np.expm1(-doc_rates)
        attributed = weights * np.bincount(
            term_ids, exposure * inverse_probs[doc_idx], len(terms)
        )
        penalty = _MIN_ATTRIBUTED_DOCUMENTS * min(1.0, 2 * iteration / _ITERATIONS) ** 2
        weights = np.maximum(
            (attributed - penalty) / (total_exposure + _PRIOR_EXPOSURE), weight_floor
        )
        unattributed = background * inverse_probs.sum() + n_toxic - len(toxic_ids)
        background = max(unattributed, 0.5) / n_documents
    return weights, float(background)


def fit_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    allowlist: Sequence[str] = ALLOWLISTED_PHRASES,
    max_documents: int = 30_000,
    max_terms: int = 20_000,
) -> Lexicon:
    """Learn up to `max_terms` terms from a hash-based sample of up to `max_documents` documents.

    `labels` has the columns `doc_id` and `toxic`. Rows with a null label or id are ignored. An id
    with conflicting labels is treated as toxic, and an id with several texts uses the maximum.
    Returns an empty lexicon unless the sample contains both classes.
    """
    with short_lived_steps():
        sample = materialize(_training_sample(docs, labels, max_documents))
        n_documents, n_toxic = sample.agg(F.count("*"), count_if("toxic")).first()
        if not 0 < n_toxic < n_documents:
            return Lexicon({}, allowlist)
        terms = _select_candidate_terms(sample, n_toxic / n_documents, max_terms)
        compute_exposures = partial(
            _exposures, Lexicon(dict.fromkeys(terms, 1.0), allowlist)
        )
        schema = "doc_id long, toxic boolean, term int, exposure double"
        # Aggregate non-toxic documents under one id, as the fit only needs their per-term totals.
        entries = (
            map_slices(sample, compute_exposures, schema)
            .withColumn("doc_id", when(col("toxic"), col("doc_id")).otherwise(0))
            .groupBy("doc_id", "toxic", "term")
            .sum("exposure")
            .toArrow()
        )
    entries = entries.sort_by([("doc_id", "ascending"), ("term", "ascending")])
    weights, background = _fit_weights(entries, terms, n_documents, n_toxic)
    term_weights = {
        term: weight
        for term, weight in zip(terms, weights.tolist())
        if weight >= _MIN_WEIGHT
    }
    return Lexicon(term_weights, allowlist, background)
