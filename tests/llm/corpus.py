"""Synthetic documents and brute-force reference implementations shared across tests."""

import random
from collections.abc import Hashable, Iterable

import pyarrow as pa

DOCUMENT_SCHEMA = {
    "doc_id": pa.int64(),
    "text": pa.string(),
    "lang": pa.string(),
    "source": pa.string(),
}


def prose(rng: random.Random, num_words: int) -> str:
    return " ".join(
        "".join(rng.choices("abcdefghiklmnoprstuw", k=rng.randint(2, 8)))
        for _ in range(num_words)
    )


LONG_TEXT = prose(random.Random(0), 40_000)

# Covers nulls in every column, empty and very long texts, duplicate rows, duplicate ids and int64 boundary ids.
EDGE_CASE_DOCUMENTS = [
    (1, None, None, None),
    (2, "", "en", "a"),
    (3, " \t\n\r\n", "en", ""),
    (4, "12 + 3 = 15", "en", "a"),
    (5, "The same row twice.", "en", "b"),
    (5, "The same row twice.", "en", "b"),
    (6, "One id for this text", "en", None),
    (6, "and for <s> this <|endoftext|> other one", None, "b"),
    (None, "No id. ÀÉÎ ΣΑΣ e\u0301 \u0301x \u00a0日本語\u2028😀\0▁\ufffd", "fr", "c"),
    (-(2**63), LONG_TEXT, "en", "c"),
    (2**63 - 1, "x", "de", "a"),
]


def components(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component, using union-find."""
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return {node: find_root(node) for node in parents}
