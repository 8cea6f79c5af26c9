"""Brute-force reference implementations of the operators."""

import base64
import hashlib
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import combinations, product

_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)


def tokenize_lowercase(text: str | None) -> list[str]:
    return _WORD.findall((text or "").encode().lower().decode())


def ngrams(words: list[str], n: int) -> list[tuple]:
    return [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]


def shingle_sets(texts: dict[int, str | None]) -> dict[int, set]:
    shingles = {}
    for doc_id, text in texts.items():
        words = tokenize_lowercase(text)
        shingles[doc_id] = set(ngrams(words, min(5, len(words)))) if words else set()
    return shingles


def links(shingles: dict[int, set]) -> Iterator[tuple[int, int]]:
    for (left_id, left), (right_id, right) in combinations(shingles.items(), 2):
        if left and 0.8 * len(right) <= len(left) <= len(right) / 0.8:
            overlap = len(left & right)
            if 100 * overlap >= 80 * (len(left) + len(right) - overlap):
                yield left_id, right_id


def connected_components(
    texts: dict[int, str | None],
) -> dict[int, tuple[int, int, int]]:
    shingles = shingle_sets(texts)
    labels = {doc_id: doc_id for doc_id in shingles}
    for left_id, right_id in links(shingles):
        low, high = sorted((labels[left_id], labels[right_id]))
        labels = {key: low if label == high else label for key, label in labels.items()}
    return {
        doc_id: (doc_id, len(shingles[doc_id]), labels[doc_id]) for doc_id in shingles
    }


def quality_signals(text: str | None) -> dict:
    words = _WORD.findall(text or "")
    lines = [line for line in (text or "").split("\n") if _WORD.search(line)]
    trigrams = ngrams(words, 3)
    counts = Counter(trigrams)
    repeated = {
        i + n for i, gram in enumerate(trigrams) if counts[gram] > 1 for n in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
        "base_failed": len(words) < 50 or 100 * len(repeated) > 50 * len(words),
    }


def base_secrets(text: str | None) -> list[tuple[str, int, int]]:
    text = text or ""
    matches = [("assign", m) for m in _ASSIGNMENT.finditer(text) if len(m[2]) >= 6]
    matches += [
        ("access", m) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20
    ]
    matches += [("hex", m) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(
        ((kind, *match.span()) for kind, match in matches), key=lambda span: span[1]
    )


def distances(pattern: list, text: list, anchored: bool) -> list[int]:
    row = [j * anchored for j in range(len(text) + 1)]
    for i, symbol in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_symbol in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (symbol != text_symbol),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row


def find_exact_duplicate_words(
    texts: dict[int, str | None], width: int
) -> dict[int, set[int]]:
    """Return each document's start offsets of words in n-grams shared with a lower-id document."""
    first_doc_ids = {}
    duplicate_offsets = defaultdict(set)
    for doc_id, text in sorted(texts.items()):
        starts = [word.start() for word in _WORD.finditer(text or "")]
        for i, window in enumerate(ngrams(tokenize_lowercase(text), width)):
            if first_doc_ids.setdefault(hash(window), doc_id) != doc_id:
                duplicate_offsets[doc_id].update(starts[i : i + width])
    return duplicate_offsets


def find_near_duplicate_words(text: list[str], source: list[str]) -> set[int]:
    """Return the word indices in near-duplicate spans of at least 50 words.

    A span must be at least 80% similar to a source span with the same first and last trigrams.
    """
    duplicate_indices = set()
    source_trigrams = ngrams(source, 3)
    anchors = [
        (x, y)
        for x, trigram in enumerate(ngrams(text, 3))
        for y, source_trigram in enumerate(source_trigrams)
        if trigram == source_trigram
    ]
    for (x, y), (last_x, last_y) in product(anchors, reversed(anchors)):
        span = range(x, last_x + 3)
        if len(span) >= 50 and not duplicate_indices.issuperset(span):
            if 5 * distances(text[x : last_x + 3], source[y : last_y + 3], True)[
                -1
            ] <= len(span):
                duplicate_indices.update(span)
    return duplicate_indices


def archive_records(pages: dict[int, str | None]) -> dict[int, tuple]:
    first_page_ids, records = {}, {}
    for page_id, html in sorted(pages.items()):
        payload = (html or "").encode()
        original_id = first_page_ids.setdefault(payload, page_id)
        type_and_ref = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        records[page_id] = (page_id, len(payload), digest, *type_and_ref)
    return records
