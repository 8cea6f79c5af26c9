"""Temperature-based source mixing: downsample large sources and upsample small ones.

A source's weight is its token share raised to an exponent, then normalised. An exponent of 1 keeps
the natural distribution and 0 makes it uniform. The exponent is lowered by bisection until the
weights reach a target entropy or a source would exceed the epoch limit.

The token budget is then allocated by weight. Each source's documents are hash-bucketed into blocks,
the blocks are permuted for every epoch, and the resulting stream is truncated at the budget. Rows
are partitioned by block, never by whole source. Only built-in Spark expressions are used.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    explode,
    lit,
    log,
    pmod,
    regexp_count,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from onblock.llm.documents import (
    WORD,
    pack_row,
    salt_duplicate_hashes,
    unpack_row,
    text_or_empty,
)
from onblock.operators.numbering import GlobalOrder
from onblock.operators.skew import lookup_join
from onblock.sources.scratch import materialize

_BISECTION_STEPS_PER_JOB = 8
_BISECTION_JOBS = 3


@dataclass(frozen=True)
class MixTarget:
    """Configuration for the target mixture.

    `evenness` interpolates the target entropy between the natural source distribution (0) and the
    uniform distribution (1). No source is read more than `max_epochs` times. The token budget is
    `budget_share` times the corpus token count.
    """

    evenness: float = 0.75
    max_epochs: float = 4.0
    budget_share: float = 1.0
    block_tokens: int = 65_536
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 <= self.evenness <= 1:
            raise ValueError("evenness must be between 0 and 1.")
        if not 0 < self.budget_share <= self.max_epochs:
            raise ValueError("budget_share must be positive and at most max_epochs.")


def _evaluate_exponents(
    sources: DataFrame, low: float, step: float, count: int
) -> list:
    """Compute the normaliser, entropy and maximum per-token weight at evenly spaced exponents."""
    exponent = low + step * col("probe")
    power = F.pow("source_tokens", exponent)
    normaliser = F.sum(power)
    probes = sources.select(
        "source_tokens", explode(sequence(lit(0), lit(count - 1))).alias("probe")
    )
    stats = probes.groupBy(exponent.alias("exponent")).agg(
        normaliser.alias("normaliser"),
        (log(normaliser) - F.sum(power * log(power)) / normaliser).alias("entropy"),
        (F.max(power / col("source_tokens")) / normaliser).alias("most_per_token"),
    )
    return sorted(stats.collect())


def source_weights(sources: DataFrame, target: MixTarget) -> DataFrame:
    """Add `exponent`, `weight` and `budget` columns to a DataFrame of per-source `source_tokens`.

    Each Spark job evaluates every midpoint the next eight bisection steps could need, so the
    sources are never collected to the driver, regardless of their number.
    """
    exponent, normaliser, budget = 1.0, 1.0, 0.0
    intervals = 2**_BISECTION_STEPS_PER_JOB
    if probes := _evaluate_exponents(sources, 0.0, 1 / intervals, intervals + 1):
        uniform, natural = probes[0], probes[-1]
        target_entropy = natural.entropy + target.evenness * (
            uniform.entropy - natural.entropy
        )
        budget = target.budget_share * natural.normaliser
        for jobs_left in reversed(range(_BISECTION_JOBS)):
            low, high = 0, intervals
            while high - low > 1:
                mid = (low + high) // 2
                meets_entropy = probes[mid].entropy >= target_entropy - 1e-12
                exceeds_max_epochs = (
                    probes[mid].most_per_token * budget > target.max_epochs
                )
                low, high = (
                    (mid, high) if meets_entropy or exceeds_max_epochs else (low, mid)
                )
            exponent = probes[high].exponent
            normaliser = probes[high].normaliser
            if jobs_left:
                step = (exponent - probes[low].exponent) / intervals
                probes = _evaluate_exponents(
                    sources, probes[low].exponent, step, intervals + 1
                )
    weight = F.pow("source_tokens", lit(exponent)) / normaliser
    return sources.withColumns(
        {
            "exponent": lit(exponent),
            "weight": weight,
            "budget": F.round(weight * budget).cast("long"),
        }
    )


def _block_schedule(bucketed_docs: DataFrame, seed: int) -> DataFrame:
    """Return each (block, epoch) that starts within its source's budget, with its token offset."""
    epochs = sequence(
        lit(0), ceil(col("budget") / col("source_tokens")).cast("int") - 1
    )
    # A struct key stops Spark from reusing the join's partitioning, which is skewed by source.
    key = struct("source_key", "source_tokens", "budget", "block").alias("key")
    block_epochs = (
        bucketed_docs.groupBy(key)
        .agg(F.sum("n_tokens").alias("block_tokens"))
        .select("key.*", "block_tokens")
        .withColumn("epoch", explode(epochs))
        .withColumn("lot", xxhash64(lit(seed), "source_key", "epoch", "block"))
    )
    ordered = GlobalOrder(block_epochs, ["source_key", "epoch", "lot", "block"])
    cumulative_tokens, _ = ordered.running_total("block_tokens")
    stream = ordered.with_columns(before=cumulative_tokens - col("block_tokens"))
    source_offsets = stream.groupBy("source_key").agg(F.min("before").alias("origin"))
    return (
        lookup_join(stream, source_offsets, "source_key")
        .withColumn("block_start", col("before") - col("origin"))
        .filter(col("block_start") < col("budget"))
        .select("source_key", "block", "epoch", "block_start")
    )


def _sample_documents(
    docs: DataFrame, target: MixTarget, columns: list[str]
) -> DataFrame:
    keyed_docs = docs.select(
        pack_row(columns),
        to_json(array("source")).alias("source_key"),
        xxhash64(lit(target.seed), "doc_id", "source", text_or_empty()).alias("hash"),
        regexp_count(text_or_empty(), lit(WORD)).cast("long").alias("n_tokens"),
    )
    nonempty_docs = materialize(keyed_docs).filter(col("n_tokens") > 0)
    nonempty_docs = salt_duplicate_hashes(
        nonempty_docs, "n_tokens", target.block_tokens
    )
    sources = nonempty_docs.groupBy("source_key").agg(
        F.sum("n_tokens").alias("source_tokens")
    )
    weights = source_weights(materialize(sources), target).filter(col("budget") > 0)

    block = pmod("hash", ceil(col("source_tokens") / target.block_tokens))
    bucketed_docs = nonempty_docs.join(weights, "source_key").withColumn("block", block)
    schedule = materialize(_block_schedule(bucketed_docs, target.seed))
    block_window = (
        Window.partitionBy("source_key", "block", "epoch")
        .orderBy(xxhash64("hash", "epoch"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    midpoint = (
        col("block_start") + F.sum("n_tokens").over(block_window) - col("n_tokens") / 2
    )
    return (
        bucketed_docs.join(schedule, ["source_key", "block"])
        .withColumn("position", midpoint / col("budget"))
        .filter(col("position") < 1)
    )


def mix_sources(
    docs: DataFrame, target: MixTarget = MixTarget(), columns: list[str] | None = None
) -> DataFrame:
    """Return one row per sampled document occurrence, with the given `columns` (default: all).

    Adds `n_tokens` (word count), the zero-based `epoch`, the mixture's `exponent`, the source's
    `weight` and a `position` from 0 to 1, overwriting columns of the same name. Sorting by
    `position` interleaves the sources by weight. Each source meets its budget to within half a
    document, and the sample counts of its documents differ by at most one.

    A null source is treated as a separate source. Rows without words add no tokens and are never
    sampled. Duplicate rows and rows with a null id are treated as ordinary documents. The result
    depends on the seed but not on input row order.
    """
    sampled = _sample_documents(docs, target, columns or docs.columns)
    return unpack_row(sampled, "n_tokens", "epoch", "exponent", "weight", "position")


def sample_mixture(docs: DataFrame, target: MixTarget = MixTarget()) -> DataFrame:
    """Return the same sample as `mix_sources`, including repeats, with only the input columns."""
    return _sample_documents(docs, target, docs.columns).select("row.*")
