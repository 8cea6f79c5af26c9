"""Score toxicity with a weighted lexicon, using Aho-Corasick matching on normalized text.

Match weights are summed and normalized by text length. The score is one minus the negative
exponential of that value, treating each match as an independent chance that the text is toxic.
"""

import math
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

import ahocorasick
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from onblock.llm.batches import Records, map_slices, to_strings
from onblock.llm.documents import select_id_and_text
from onblock.llm.folding import fold

# Common benign phrases that contain a potentially offensive word.
ALLOWLISTED_PHRASES = (
    "chicken breast*",
    "clown fish",
    "dumb terminal*",
    "dumb waiter*",
    "fool proof",
    "garbage collect*",
    "idiot proof",
    "kill switch*",
    "kill the process",
    "maine coon*",
    "pond scum",
    "soap scum",
    "take out the trash",
    "trash bag*",
    "trash can",
    "trash cans",
)

_WORDS_PER_UNIT = 100
_ALLOWLIST_MARKER = -1


@dataclass(frozen=True)
class Lexicon:
    """Weighted words or phrases, plus allowlisted phrases within which matches are ignored.

    Entries match whole words. A trailing `*` makes an entry a prefix match.
    `background` is the baseline weight of every text, even one with no matches.
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = ALLOWLISTED_PHRASES
    background: float = 0.0

    @cached_property
    def terms(self) -> list[str]:
        """The lexicon terms, indexed by the term IDs that `hits` returns."""
        return list(self.weights)

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        entries = [
            *enumerate(self.terms),
            *((_ALLOWLIST_MARKER, phrase) for phrase in self.exceptions),
        ]
        patterns = [
            (i, fold(entry)[: -1 if entry.endswith("*") else None])
            for i, entry in entries
        ]
        # The digit 1 is normalized to i but can also stand for l. Exact spellings take precedence.
        for term_id, pattern in [
            *((i, p.replace("l", "i")) for i, p in patterns),
            *patterns,
        ]:
            if pattern.strip():
                automaton.add_word(pattern, (term_id, len(pattern)))
        automaton.make_automaton()
        return automaton

    def hits(self, normalized: str) -> Counter[int]:
        """Count matches per term ID in normalized text, ignoring those in allowlisted phrases."""
        if not len(self._automaton):
            return Counter()
        matches = (
            (end - size, -end, term_id)
            for end, (term_id, size) in self._automaton.iter(normalized)
        )
        counts, allowlisted_end = Counter(), -1
        for _, negative_end, term_id in sorted(matches):
            if term_id == _ALLOWLIST_MARKER:
                allowlisted_end = max(
                    allowlisted_end, normalized.find(" ", -negative_end)
                )
            elif -negative_end > allowlisted_end:
                counts[term_id] += 1
        return counts


def compute_length_norm(normalized: str) -> float:
    """Return the length normalization divisor: 1 + word count / 100."""
    return 1 + (normalized.count(" ") - 1) / _WORDS_PER_UNIT


def _score_batch(shared: Broadcast, batch: pa.RecordBatch) -> Records:
    lexicon, results = shared.value, []
    for doc_id, normalized in zip(
        batch["doc_id"].to_pylist(), map(fold, to_strings(batch["text"]))
    ):
        hits = {
            lexicon.terms[term_id]: count
            for term_id, count in lexicon.hits(normalized).items()
        }
        weight = sum(lexicon.weights[term] * count for term, count in hits.items())
        score = -math.expm1(
            -max(lexicon.background + weight / compute_length_norm(normalized), 0.0)
        )
        results.append(
            {
                "doc_id": doc_id,
                "score": score,
                "n_hits": sum(hits.values()),
                "terms": sorted(hits),
            }
        )
    return results


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return `doc_id`, a `score` from 0 to 1, `n_hits` and the matched `terms` for each input row.

    Null and empty texts get the baseline score from `background`. Duplicate rows are each scored.
    No shuffle is required.
    """
    broadcast_lexicon = docs.sparkSession.sparkContext.broadcast(lexicon)
    schema = "doc_id long, score double, n_hits long, terms array<string>"
    return map_slices(
        select_id_and_text(docs), partial(_score_batch, broadcast_lexicon), schema
    )
