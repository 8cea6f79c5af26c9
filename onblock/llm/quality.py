"""Document-level quality rules and host-level quality filtering.

If most of a host's documents fail the rules, its remaining documents are dropped too. Failure rates
are noisy for small hosts, so each rate is shrunk towards a beta prior fitted across all hosts.
Uses only built-in Spark expressions.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    avg,
    col,
    concat_ws,
    count,
    count_if,
    flatten,
    inline,
    length,
    lit,
    lower,
    nullif,
    regexp_count,
    regexp_extract,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    var_samp,
    when,
    xxhash64,
)

from onblock.llm.documents import WORD, evaluate_once, pack_row, text_or_empty, words
from onblock.sources.scratch import materialize, materialize_last

SIGNALS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_POSITION_BITS = 32
_SYMBOL = r"[#*$%&|<>]"
_URL_HOST_PATTERN = r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)"


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality rules. The first two define the base rule."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbols_per_word: float = 0.25
    max_duplicate_line_share: float = 0.8
    mean_word_length: tuple[float, float] = (1.5, 25.0)
    max_host_failure_rate: float = 0.6


@dataclass(frozen=True)
class BetaPrior:
    """Prior on a host's failure rate, with `strength` as a pseudo-count of documents."""

    mean: float
    strength: float


def _duplicate_positions(
    entries: Column,
    key: Callable[[Column], Column],
    position: Callable[[Column], Column],
) -> Column:
    """Return the positions of entries with duplicate keys. Equal keys must sort adjacently."""

    def find_duplicates(ordered: Column) -> Column:
        indices = sequence(lit(1), size(ordered) - 1)
        duplicates = F.filter(indices, lambda i: key(ordered[i]) == key(ordered[i - 1]))
        pairs = transform(
            duplicates, lambda i: array(position(ordered[i - 1]), position(ordered[i]))
        )
        return when(size(ordered) > 1, array_distinct(flatten(pairs))).otherwise(
            array()
        )

    return evaluate_once(sort_array(entries), find_duplicates)


def _words_in_repeated_windows(tokens: Column) -> Column:
    """Count the words covered by repeated trigrams, using an array sort to avoid a shuffle.

    Integers sort much faster than strings, so each trigram's hash and position are first packed
    into one integer. Only trigrams with matching hashes are then compared as text.
    """

    def get_trigram(pos: Column) -> list[Column]:
        return [tokens[pos], tokens[pos + 1], tokens[pos + 2]]

    def to_hash_entry(pos: Column) -> Column:
        return shiftleft(xxhash64(*get_trigram(pos)), _POSITION_BITS).bitwiseOR(pos)

    def to_text_entry(pos: Column) -> Column:
        return struct(concat_ws(" ", *get_trigram(pos)).alias("text"), pos.alias("at"))

    candidate_positions = _duplicate_positions(
        transform(sequence(lit(0), size(tokens) - 3), to_hash_entry),
        lambda packed: shiftright(packed, _POSITION_BITS),
        lambda packed: packed.bitwiseAND(2**_POSITION_BITS - 1).cast("int"),
    )
    trigrams = transform(candidate_positions, to_text_entry)
    starts = _duplicate_positions(
        trigrams, lambda entry: entry.text, lambda entry: entry.at
    )
    covered = flatten(transform(starts, lambda pos: array(pos, pos + 1, pos + 2)))
    return when(size(tokens) > 3, size(array_distinct(covered))).otherwise(0)


def _compute_signals(text: Column) -> Column:
    def build_signals(tokens: Column, lines: Column) -> Column:
        signals = {
            "n_words": size(tokens),
            "word_chars": length(concat_ws("", tokens)),
            "n_symbols": regexp_count(text, lit(_SYMBOL)),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _words_in_repeated_windows(tokens),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in signals.items())
        )

    lines_with_words = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
    tokenized = struct(words(text).alias("tokens"), lines_with_words.alias("lines"))
    return evaluate_once(tokenized, lambda doc: build_signals(doc.tokens, doc.lines))


def _apply_rules(
    docs: DataFrame, passthrough_col: Column, rules: QualityRules
) -> DataFrame:
    host = regexp_extract(
        lower(trim(col("source").cast("string"))), _URL_HOST_PATTERN, 1
    )
    signals = docs.select(
        passthrough_col,
        nullif(host, lit("")).alias("host"),
        inline(array(_compute_signals(text_or_empty()))),
    )
    n_words = col("n_words")
    min_length, max_length = rules.mean_word_length
    violations = {
        "too_short": n_words < rules.min_words,
        "repetitive": 100 * col("n_repeat_words") > rules.max_repeat_percent * n_words,
        "symbols": col("n_symbols") > rules.max_symbols_per_word * n_words,
        "duplicate_lines": col("n_dup_lines")
        > rules.max_duplicate_line_share * col("n_lines"),
        "word_length": ~col("word_chars").between(
            min_length * n_words, max_length * n_words
        ),
    }
    failed_rules = array_compact(
        array(*(when(cond, name) for name, cond in violations.items()))
    )
    return signals.withColumns(
        {
            "base_failed": violations["too_short"] | violations["repetitive"],
            "failed_rules": failed_rules,
        }
    )


def fit_prior(hosts: DataFrame) -> BetaPrior:
    """Fit a beta prior to the hosts' `documents` and `failures` by the method of moments.

    Hosts are weighted equally so that a large one cannot dominate. The more the rates vary beyond
    sampling noise, the weaker the prior. Its strength is capped at the total document count, with
    a minimum of two.
    """
    rate = col("failures") / col("documents")
    mean, variance, mean_inverse_size, total_docs = hosts.agg(
        avg(rate), var_samp(rate), avg(1 / col("documents")), F.sum("documents")
    ).first()
    if not variance or mean_inverse_size == 1:
        return BetaPrior(mean or 0.0, max(total_docs or 0, 2))
    correlation = (variance / (mean * (1 - mean)) - mean_inverse_size) / (
        1 - mean_inverse_size
    )
    strength = 1 / correlation - 1 if correlation > 0 else total_docs
    return BetaPrior(mean, max(min(strength, total_docs), 2))


def evaluate_hosts(rule_results: DataFrame, max_failure_rate: float) -> DataFrame:
    """Return the smoothed failure rate and a rejection flag for each `host`.

    A document fails if it has any `failed_rules`. A host is rejected if its smoothed rate exceeds
    both `max_failure_rate` and the mean failure rate across hosts.
    """
    hosts = materialize(
        rule_results.filter(col("host").isNotNull())
        .groupBy("host")
        .agg(
            count("*").alias("documents"),
            count_if(size("failed_rules") > 0).alias("failures"),
        )
    )
    prior = fit_prior(hosts)
    failures = col("failures")
    documents = col("documents")
    rate = (failures + prior.mean * prior.strength) / (documents + prior.strength)
    is_rejected = (rate > max_failure_rate) & (failures / documents > prior.mean + 1e-9)
    return hosts.select(
        "host", rate.alias("host_failure_rate"), is_rejected.alias("host_rejected")
    )


def _evaluate_documents(
    docs: DataFrame, passthrough_col: Column, rules: QualityRules
) -> DataFrame:
    rule_results = materialize(_apply_rules(docs, passthrough_col, rules))
    host_results = evaluate_hosts(rule_results, rules.max_host_failure_rate)
    joined = rule_results.join(host_results, "host", "left").fillna(
        {"host_rejected": False}
    )
    return joined.withColumn(
        "kept", (size("failed_rules") == 0) & ~col("host_rejected")
    )


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return `doc_id`, the `SIGNALS`, pass/fail flags and failure reasons for each input row.

    `word_chars` counts the code points in words, `n_dup_lines` the lines that contain a word and
    duplicate an earlier line, and `n_repeat_words` the words in trigrams that occur more than once.
    A row is `kept` if it passes every rule and its host isn't rejected.

    The host is the domain in `source`, which may be a URL or any name. Rows without a host are
    evaluated on the document rules only. Null text is treated as empty and fails as too short.
    Duplicate rows are each counted and returned.
    """
    result_cols = (
        "base_failed",
        "kept",
        "failed_rules",
        "host",
        "host_failure_rate",
        "host_rejected",
    )
    return _evaluate_documents(docs, col("doc_id"), rules).select(
        "doc_id", *SIGNALS, *result_cols
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass `evaluate_quality` with all columns, without materializing them."""
    key = struct("doc_id", xxhash64(text_or_empty(), "source").alias("digest")).alias(
        "key"
    )
    rejected = materialize_last(
        lambda: _evaluate_documents(docs, key, rules).filter("NOT kept").select("key")
    )
    keyed = docs.select(pack_row(docs.columns), key)
    # Rejected rows are a large share of any corpus, and a shuffle hash join avoids sorting texts.
    return keyed.join(rejected.hint("shuffle_hash"), "key", "left_anti").select("row.*")
