"""Brute-force reference implementations of the deduplication operators."""

import hashlib
import itertools
import re
from collections import Counter

from tests.llm.corpora import lower, split_words


def expected_passage_removal(docs: list[tuple], window_size: int) -> list[tuple]:
    """Remove duplicate passages by counting every byte window.

    Return (ID, total bytes, bytes removed, span count, SHA-256 of the remainder) per document.
    """
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    counts = Counter(
        hash(data[start : start + window_size])
        for _, data in encoded
        for start in range(len(data) - window_size + 1)
    )
    rows = []
    for doc_id, data in encoded:
        mask = bytearray(len(data))
        for start in range(len(data) - window_size + 1):
            if counts[hash(data[start : start + window_size])] > 1:
                mask[start : start + window_size] = b"\1" * window_size
        remaining = bytes(
            byte for byte, is_removed in zip(data, mask) if not is_removed
        )
        n_spans = (b"\0" + mask).count(b"\0\1")
        rows.append(
            (
                doc_id,
                len(data),
                sum(mask),
                n_spans,
                hashlib.sha256(remaining).hexdigest(),
            )
        )
    return rows


def shingles(text: str | None) -> set[tuple]:
    words = split_words(lower(text))
    starts = range(max(len(words) - 4, 1 if words else 0))
    return {tuple(words[start : start + 5]) for start in starts}


def expected_near_duplicate_groups(docs: list[tuple]) -> list[tuple]:
    """Group near-duplicates into connected components using all-pairs Jaccard similarity.

    Return (ID, shingle count, smallest ID in the component, whether it has that ID) per document.
    """
    shingle_sets = {doc_id: set(map(hash, shingles(text))) for doc_id, text in docs}
    labels = {doc_id: doc_id for doc_id in shingle_sets}
    for (a, set_a), (b, set_b) in itertools.combinations(shingle_sets.items(), 2):
        overlap = len(set_a & set_b)
        if (
            overlap
            and 100 * overlap >= 75 * (len(set_a) + len(set_b) - overlap)
            and labels[a] != labels[b]
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = {
                doc_id: low if label == high else label
                for doc_id, label in labels.items()
            }
    return [
        (doc_id, len(shingle_sets[doc_id]), label, label == doc_id)
        for doc_id, label in labels.items()
    ]


def spelled(text: str | None) -> str:
    """Normalise ASCII case and punctuation, joining and padding the words with single spaces."""
    return " " + " ".join(re.findall(r"[0-9a-z\x80-\U0010ffff]+", lower(text))) + " "


def expected_greedy_tiles(text: list, item: list, min_match: int) -> list[tuple]:
    """Compute greedy string tiling, trying all start pairs for each longest unused match."""
    text, item, tiles = list(text), list(item), []
    while True:
        best = (0, 0, 0)
        for text_start, item_start in itertools.product(
            range(len(text)), range(len(item))
        ):
            pairs = zip(text[text_start:], item[item_start:])
            length = len(
                list(itertools.takewhile(lambda pair: pair[0] == pair[1], pairs))
            )
            if length > best[2]:
                best = (text_start, item_start, length)
        text_start, item_start, length = best
        if length < min_match:
            return tiles
        tiles.append(best)
        text[text_start : text_start + length] = [object()] * length
        item[item_start : item_start + length] = [object()] * length
