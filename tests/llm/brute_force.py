"""Brute-force reference implementations of the exact operators."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict
from collections.abc import Mapping
from fractions import Fraction
from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

Texts = Mapping[int, str | None]

BASE_PHRASES = {
    ("under", "the", "mit", "license"): "mit",
    ("apache", "license", "version", "2"): "apache-2",
    ("cc", "by", "nc"): "cc-by-nc",
}


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))


def windows(words: list[str], size: int) -> list[tuple[str, ...]]:
    return [
        tuple(words[start : start + size]) for start in range(len(words) - size + 1)
    ]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def measures(text: str | None) -> tuple[int, ...]:
    """Return (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words) for a text."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text or ""),
        len(lines) - len(set(lines)),
        len(_find_repeated_positions(words, 3, Counter(windows(words, 3)))),
    )


def copies(texts: Texts) -> list[tuple]:
    ids_by_text = defaultdict(list)
    for doc_id, text in texts.items():
        ids_by_text[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return [
        (doc_id, min(ids), len(ids), doc_id == min(ids), sha256(text))
        for text, ids in ids_by_text.items()
        for doc_id in ids
    ]


def shingles(text: str | None, width: int = 5) -> frozenset:
    words = split_words(ascii_lower(text))
    return frozenset(windows(words, min(width, len(words))) if words else ())


def links(
    texts: Texts, width: int = 5, threshold: Fraction = Fraction(4, 5)
) -> list[tuple]:
    shingle_sets = sorted(
        (doc_id, shingles(text, width)) for doc_id, text in texts.items()
    )
    return [
        (id_a, id_b, overlap / len(set_a | set_b))
        for (id_a, set_a), (id_b, set_b) in combinations(shingle_sets, 2)
        if (overlap := len(set_a & set_b))
        and overlap >= threshold * (len(set_a) + len(set_b) - overlap)
    ]


def components(
    texts: Texts, width: int = 5, threshold: Fraction = Fraction(4, 5)
) -> list[tuple]:
    component_by_id = {doc_id: {doc_id} for doc_id in texts}
    for id_a, id_b, _ in links(texts, width, threshold):
        merged = component_by_id[id_a] | component_by_id[id_b]
        component_by_id.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, len(shingles(text, width)), min(component_by_id[doc_id]))
        for doc_id, text in texts.items()
    ]


def find_license_positions(text: str | None) -> tuple:
    """Return (n_words, n_base, first_word, last_word, base_labels) for a text."""
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
    matches = [
        (start, label)
        for phrase, label in BASE_PHRASES.items()
        for start, window in enumerate(windows(words, len(phrase)))
        if window == phrase
    ]
    starts = [start for start, _ in matches]
    labels = sorted({label for _, label in matches})
    first = min(starts, default=None)
    last = max(starts, default=None)
    return len(words), len(matches), first, last, ",".join(labels)


def remove_repeats(texts: Texts, window: int = 35) -> list[tuple]:
    """Remove repeated n-grams and return (doc_id, n_words, n_removed, remaining text) rows."""
    words_by_id = {doc_id: split_words(text) for doc_id, text in texts.items()}
    ngram_counts = Counter(
        ngram for words in words_by_id.values() for ngram in windows(words, window)
    )
    rows = []
    for doc_id, words in words_by_id.items():
        removed = _find_repeated_positions(words, window, ngram_counts)
        remaining_text = " ".join(
            word for position, word in enumerate(words) if position not in removed
        )
        rows.append((doc_id, len(words), len(removed), remaining_text))
    return rows


def _find_repeated_positions(
    words: list[str], size: int, ngram_counts: Counter
) -> set[int]:
    starts = (
        start
        for start, ngram in enumerate(windows(words, size))
        if ngram_counts[ngram] > 1
    )
    return {position for start in starts for position in range(start, start + size)}
