"""Brute-force reference implementations, written for clarity and sharing no code with the operators."""

import re

import numpy as np
from xxhash import xxh64_intdigest


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def fingerprint(text: str | None, width: int = 3) -> int:
    words = words_of(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingle_starts = range(max(len(words) - width + 1, bool(words)))
    hashes = [
        xxh64_intdigest(" ".join(words[i : i + width]).encode(), 42)
        for i in shingle_starts
    ]
    hashes = np.array(hashes, np.uint64)
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def min_reachable_ids(ids: list[int], adjacency: np.ndarray) -> list[int]:
    """Return the smallest ID in each node's connected component, given a symmetric adjacency matrix."""
    component_ids: dict[int, int] = {}
    for root in np.argsort(ids):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = ids[root]
                stack.extend(np.flatnonzero(adjacency[node]))
    return [component_ids[node] for node in range(len(ids))]


def remove_repeated_spans(texts: list[str | None], window: int = 20) -> list[list[str]]:
    """Return each text's words, dropping those covered by a previously seen span of `window` words."""
    seen_spans, deduped_texts = set(), []
    for words in map(words_of, texts):
        removed_indices = set()
        for i in range(len(words) - window + 1):
            span = " ".join(words[i : i + window])
            if span in seen_spans:
                removed_indices.update(range(i, i + window))
            seen_spans.add(span)
        deduped_texts.append(
            [word for i, word in enumerate(words) if i not in removed_indices]
        )
    return deduped_texts
