"""Plain versions of what the operators compute, for the small rows of the tests."""

from __future__ import annotations

import re


def shingles(text: str | None, size: int = 5) -> set[tuple[str, ...]]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    if len(words) < size:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)}


def components(items, linked) -> dict:
    """Smallest item that links lead to, by trying every pair."""
    label = {i: i for i in items}
    for a in items:
        for b in items:
            if a < b and label[a] != label[b] and linked(a, b):
                low, high = sorted((label[a], label[b]))
                label = {i: low if x == high else x for i, x in label.items()}
    return label
