"""Detect credentials in text and use owner counts to separate likely live ones from examples.

A tutorial key appears under many unrelated owners, while a real key has one owner, however many
repositories contain it. Each candidate value is therefore hashed, and distinct repositories and
owners are counted per hash across the corpus. The scan never outputs unhashed values.
Uses only built-in Spark expressions.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    length,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
    zip_with,
)

from onblock.llm.documents import evaluate_once, text_or_empty
from onblock.operators.skew import lookup_join
from onblock.sources.scratch import materialize


class SecretKind(NamedTuple):
    """A credential regex. The full match is the span, and `group` captures the secret value."""

    name: str
    pattern: str
    group: int = 0
    min_length: int = 1


BASE_KINDS = (
    SecretKind(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=6,
    ),
    SecretKind("access", r"AKIA[A-Z0-9]{16,}"),
    SecretKind("hex", r"[0-9a-f]{24,}"),
)
# Additional credential types with published formats.
FORMAT_KINDS = (
    SecretKind(
        "prefixed", r"(?:gh[pousr]_|glpat-|xox[abprs]-|sk_live_|AIza)[A-Za-z0-9_-]{16,}"
    ),
    SecretKind("jwt", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretKind("bearer", r"Bearer\x20+([A-Za-z0-9+/_.~=-]{20,})", group=1),
    SecretKind("url_password", r"://[^\s/:@]++:([^\s/@]++)@", group=1, min_length=6),
    SecretKind(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----([\w+/=\s]{40,})",
        group=1,
    ),
)

_PLACEHOLDER = (
    r"(?i)example|sample|dummy|placeholder|change_?me|your_|redacted|xxxx|123456"
)
_MIN_DISTINCT_CHARACTERS = 6


def _find_matches(text: Column, rank: int, kind: SecretKind) -> Column:
    """Return the leftmost matches of `kind` and the gap before each, in place of regex offsets."""

    def build_match_struct(match: Column, gap: Column) -> Column:
        value = regexp_extract(match, kind.pattern, kind.group)
        has_varied_chars = (
            size(array_distinct(split(value, ""))) >= _MIN_DISTINCT_CHARACTERS
        )
        return struct(
            lit(rank).alias("rank"),
            lit(kind.name).alias("kind"),
            length(gap).alias("gap"),
            length(match).alias("length"),
            when(length(value) >= kind.min_length, sha2(value, 256)).alias(
                "value_hash"
            ),
            (has_varied_chars & ~value.rlike(_PLACEHOLDER)).alias("looks_live"),
        )

    def zip_with_gaps(matches: Column) -> Column:
        # Spark's regex extraction returns no offsets, so they are derived from the gaps later.
        gaps = F.slice(split(text, kind.pattern), 1, size(matches))
        return when(
            size(matches) > 0, zip_with(matches, gaps, build_match_struct)
        ).otherwise(array())

    return evaluate_once(regexp_extract_all(text, lit(kind.pattern), 0), zip_with_gaps)


def _extract_candidates(docs: DataFrame, kinds: tuple[SecretKind, ...]) -> DataFrame:
    matches = concat(
        *(_find_matches(col("text"), rank, kind) for rank, kind in enumerate(kinds))
    )
    source_cols = ("row_key", "repository", "owner")
    cumulative_window = Window.partitionBy("row_key", "rank").orderBy("number")
    return (
        docs.select(*source_cols, posexplode(matches).alias("number", "match"))
        .select(*source_cols, "number", "match.*")
        .distinct()
        .withColumn("end", F.sum(col("gap") + col("length")).over(cumulative_window))
        .withColumn("start", col("end") - col("length"))
        .filter(col("value_hash").isNotNull())
    )


def count_repositories_and_owners(candidates: DataFrame) -> DataFrame:
    """Count the distinct `repositories` and `owners` for each `value_hash`."""
    per_owner = candidates.groupBy("value_hash", "owner").agg(
        count_distinct("repository").alias("repositories")
    )
    return per_owner.groupBy("value_hash").agg(
        F.sum("repositories").alias("repositories"), count("owner").alias("owners")
    )


def scan_secrets(
    docs: DataFrame,
    repository_col: str = "doc_id",
    owner_col: str = "source",
    min_example_owners: int = 3,
    kinds: tuple[SecretKind, ...] = BASE_KINDS + FORMAT_KINDS,
) -> DataFrame:
    """Return each input row's `doc_id` and its `findings`, sorted by start, then `kinds` order.

    A finding contains its `kind`, its `start` and exclusive `end` in code points, the `value_hash`,
    that hash's `repositories` and `owners` counts, and a `verdict`. The verdict is `example` for
    values with at least `min_example_owners` owners. Below that, it is `placeholder` if the value
    has too few distinct characters or matches a placeholder pattern, `shared` if it has multiple
    owners, and `live` otherwise.

    `repository_col` and `owner_col` are column names; by default each document is a repository
    owned by its source. Nulls in these columns are not counted. Null text is treated as empty.
    Duplicate rows are counted once, but all are returned.
    """
    digest = xxhash64(text_or_empty(), to_json(struct(repository_col, owner_col)))
    keyed = docs.select(
        struct("doc_id", digest.alias("digest")).alias("row_key"),
        col(repository_col).alias("repository"),
        col(owner_col).alias("owner"),
        text_or_empty().alias("text"),
    )
    candidates = materialize(_extract_candidates(keyed, kinds))
    verdict = (
        when(col("owners") >= min_example_owners, "example")
        .when(~col("looks_live"), "placeholder")
        .when(col("owners") > 1, "shared")
        .otherwise("live")
        .alias("verdict")
    )
    fields = (
        "start",
        "rank",
        "kind",
        "end",
        "value_hash",
        "repositories",
        "owners",
        verdict,
    )
    findings_by_row = (
        lookup_join(candidates, count_repositories_and_owners(candidates), "value_hash")
        .groupBy("row_key")
        .agg(sort_array(collect_list(struct(*fields))).alias("findings"))
    )
    findings = transform("findings", lambda finding: finding.dropFields("rank"))
    return lookup_join(
        keyed.select("row_key"), findings_by_row, "row_key", "left"
    ).select("row_key.doc_id", coalesce(findings, array()).alias("findings"))
