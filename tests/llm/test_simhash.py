import random
import re
from itertools import combinations

import pyarrow as pa
import pytest
import xxhash

from starhouse.llm import jobs, simhash
from starhouse.llm.union_find import find_roots
from starhouse.operators import lookup
from starhouse.sources.scratch import materialize
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, components


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        words[start : start + 4] for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def test_clusters_match_all_pairs_comparison(spark, small_feeds, sample_documents):
    fingerprints = {
        doc_id: reference_simhash(text) for doc_id, text, *_ in sample_documents
    }
    edges = (
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    )
    roots = components(fingerprints, edges)
    expected = [
        (doc_id, f"{value:016x}", roots[doc_id])
        for doc_id, value in fingerprints.items()
    ]
    assert_same_rows(jobs.simhash_duplicates(spark, small_feeds).collect(), expected)


@pytest.mark.parametrize(
    ("distance", "slice_size"), [(1, 2048), (4, 2048), (4, 3), (6, 2048)]
)
def test_fingerprint_edges_preserve_components_for_random_bit_flips(
    table, monkeypatch, distance, slice_size
):
    monkeypatch.setattr(simhash, "SLICE_FINGERPRINTS", slice_size)
    rng, fingerprints = random.Random(5), set()
    for num_variants in [1] * 300 + [150]:
        centre = rng.getrandbits(64)
        bit_flips = (
            rng.sample(range(64), distance + rng.randint(0, 1))
            for _ in range(num_variants)
        )
        fingerprints |= {
            centre,
            *(centre ^ sum(1 << bit for bit in bits) for bits in bit_flips),
        }
    signed_df = table(
        ((value - (value >> 63 << 64),) for value in fingerprints),
        {"fingerprint": pa.int64()},
    )
    edges = [
        (a % 2**64, b % 2**64)
        for a, b in simhash.fingerprint_edges(
            signed_df, distance, materialize
        ).collect()
    ]
    expected_edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= distance
    ]
    assert components(fingerprints, edges) == components(fingerprints, expected_edges)


def test_clusters_and_deduplicates_edge_case_documents(odd_documents):
    rows = simhash.near_duplicates(odd_documents).collect()
    expected = [
        (doc_id, reference_simhash(text), 1 if doc_id in (2, 3) else doc_id)
        for doc_id, text, *_ in EDGE_CASE_DOCUMENTS
    ]
    assert_same_rows(
        [(doc_id, fingerprint % 2**64, root) for doc_id, fingerprint, root in rows],
        expected,
    )
    deduped_rows = simhash.drop_near_duplicates(odd_documents).collect()
    assert_same_rows(
        deduped_rows,
        [row for row in set(odd_documents.collect()) if row.doc_id not in (2, 3)],
    )


def test_union_find_resolves_chain_and_star_graphs_without_broadcasts(
    table, monkeypatch
):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", -1)
    edges = [
        *((n, n + 1) for n in range(60)),
        *((500, leaf) for leaf in range(100, 500)),
        (700, 701),
        (701, 700),
    ]
    roots = find_roots(
        table([*edges, (900, 900)], {"a": pa.int64(), "b": pa.int64()}), materialize
    ).collect()
    expected = components({node for edge in edges for node in edge}, edges)
    assert len(roots) == len(expected) and len({root for _, root in roots}) == 3
    assert components(expected, roots) == expected
