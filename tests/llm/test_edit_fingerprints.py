import random

import numpy as np
import pytest

from starhouse.llm import buckets, edit_groups
from starhouse.llm import edit_fingerprints as edits
from starhouse.llm.edit_distance import are_near_duplicates
from starhouse.operators import lookup
from starhouse.sources import scratch
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, prose


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    for _ in range(num_edits):
        pos = rng.randrange(len(text))
        inserted, num_deleted = rng.choice([("", 1), ("é", 0), ("a", 1)])
        text = text[:pos] + inserted + text[pos + num_deleted :]
    return text


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for left_char in left:
        prev_row, row = row, [row[0] + 1]
        for pos, right_char in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[pos + 1] + 1,
                    prev_row[pos] + (left_char != right_char),
                )
            )
    return row[-1]


def test_fingerprints_match_step_by_step_reference_walks():
    rng = random.Random(8)
    texts = ["x", "😀é", prose(rng, 200)[:256], prose(rng, 200)[:257], prose(rng, 300)]
    for text, samples in zip(texts, edits.compute_fingerprints(texts)):
        keys = [int(edits._character_keys()[ord(char)]) for char in text]
        for walk in range(edits.WALKS):
            embedding, pos = [], 0
            while pos < len(text):
                bit_index = (
                    walk * edits._PERIOD // edits.WALKS + len(embedding) + keys[pos]
                ) % edits._PERIOD
                embedding.append(keys[pos] % 255 + 1)
                pos += edits._ticks_to_next_move()[bit_index] == 1
            (ticks,) = edits._sampled_ticks(walk, np.array([len(embedding)]))
            assert samples[walk].tolist() == [embedding[tick] for tick in ticks]


def test_similarity_decreases_with_edits_at_any_position():
    rng = random.Random(9)
    text, other = prose(rng, 1500), prose(rng, 1500)
    variants = [text, "shifted " + text, text[:6750] + other[:2250], other, ""]
    matches = edits.compute_fingerprints(variants) == edits.compute_fingerprints([text])
    same, shifted, new_suffix, unrelated, empty = matches.mean(axis=(1, 2))
    assert (
        same == 1
        and shifted > 0.6
        and new_suffix == pytest.approx(0.77, abs=0.1)
        and unrelated < 0.2
        and empty == 0
    )


def test_verification_matches_exact_edit_distance():
    rng = random.Random(10)
    for _ in range(150):
        left = "".join(rng.choices("ab", k=rng.randint(8, 90)))
        right = apply_random_edits(rng, left, rng.randint(0, 6))
        assert edits.is_near_duplicate(left, right) == (
            edit_distance(left, right) <= min(len(left), len(right)) // 20
        )


def test_groups_near_duplicates_and_rejects_false_positives(table):
    rng, rows = random.Random(11), []
    for base_id in range(0, 400, 4):
        text = prose(rng, rng.choice([100, 400, 2000]))
        rows += enumerate(
            [
                text,
                text,
                apply_random_edits(rng, text, rng.randint(1, 5)),
                text + prose(rng, 15),
            ],
            base_id,
        )
    groups = dict(edits.find_near_duplicates(table(rows)).collect())
    for base_id in range(0, 400, 4):
        length = len(rows[base_id][1])
        extended_length = len(rows[base_id + 3][1])
        assert groups[base_id] == groups[base_id + 1] == base_id and groups[
            base_id + 2
        ] in (base_id, base_id + 2)
        assert groups[base_id + 3] == (
            base_id if extended_length - length <= length // 20 else base_id + 3
        )
    assert (
        np.mean([groups[doc_id] == doc_id - 2 for doc_id in range(2, 400, 4)]) >= 0.95
    )


@pytest.mark.parametrize("length", [660, 3000, 40_000])
def test_edit_threshold_scales_with_text_length(length):
    # The synthetic text never contains "#", so each one substituted or inserted costs exactly one edit.
    text = prose(random.Random(12), length)[:length]
    at_threshold = "".join(
        "#" if pos % 20 == 10 else char for pos, char in enumerate(text)
    )
    assert edits.is_near_duplicate(text, at_threshold) and not edits.is_near_duplicate(
        text, "#" + at_threshold[1:]
    )
    prefixed = "#" * (length // 20) + text
    assert edits.is_near_duplicate(prefixed, text) and not edits.is_near_duplicate(
        prefixed + "#", text
    )


def test_groups_long_near_duplicates_with_many_edits(table):
    # Synthetic texts with random edits; the last edit rate exceeds the threshold.
    rng, rows, expected = random.Random(13), [], []
    for num_words in 300, 1000, 4000:
        for edit_rate in 0.01, 0.02, 0.045, 0.08:
            text, base_id = prose(rng, num_words), len(rows)
            rows += enumerate(
                [text, apply_random_edits(rng, text, int(edit_rate * len(text)))],
                base_id,
            )
            expected += [
                (base_id, base_id),
                (base_id + 1, base_id + (edit_rate > 0.05)),
            ]
    assert_same_rows(edits.find_near_duplicates(table(rows)).collect(), expected)


@pytest.mark.parametrize("few_outsiders", [buckets.FEW_OUTSIDERS, 0])
def test_edit_threshold_of_repetitive_texts_depends_on_length(
    table, monkeypatch, few_outsiders
):
    monkeypatch.setattr(buckets, "FEW_OUTSIDERS", few_outsiders)
    # A synthetic text with few distinct shingles, edited into a chain of near-duplicates and one non-duplicate.
    rng = random.Random(14)
    texts = [prose(rng, 5) * 100]
    for edit_rate in 0.04, 0.04, 0.04, 0.04, 0.08:
        texts.append(apply_random_edits(rng, texts[-1], int(edit_rate * len(texts[0]))))
    assert dict(edits.find_near_duplicates(table(enumerate(texts))).collect()) == {
        0: 0,
        1: 0,
        2: 0,
        3: 0,
        4: 0,
        5: 5,
    }


@pytest.mark.parametrize("length", [1, 25, 64, 128, 300, 3000])
def test_batched_verification_matches_single_pair_verification(length):
    # Synthetic texts, edited so that many pairs are close to the threshold.
    rng, limit = random.Random(15), length // 20
    text = "".join(rng.choices("ab😀", k=length))
    texts = [
        "",
        text,
        text[limit:],
        "#" * limit + text,
        text + "#" * limit,
        text[limit // 2 :] + "#" * (limit // 2),
    ]
    texts += [
        apply_random_edits(rng, text, rng.randint(0, limit + 1)) for _ in range(20)
    ]
    left_indices, right_indices = np.indices((len(texts), len(texts))).reshape(2, -1)
    expected = [
        edits.is_near_duplicate(texts[left], texts[right])
        for left, right in zip(left_indices, right_indices)
    ]
    assert are_near_duplicates(texts, left_indices, right_indices).tolist() == expected


def test_groups_many_variants_exactly_without_materializing_diffs(table, monkeypatch):
    # Randomly edited variants of one synthetic text; many are only transitively connected.
    rng = random.Random(16)
    texts = [prose(rng, 100)]
    for _ in range(60):
        texts.append(
            apply_random_edits(
                rng, rng.choice(texts[:12]), rng.randint(5, len(texts[0]) // 14)
            )
        )
    expected = list(range(len(texts)))
    for left, right in zip(*np.triu_indices(len(texts), 1)):
        if edits.is_near_duplicate(texts[left], texts[right]):
            low, high = sorted((expected[left], expected[right]))
            expected = [low if group == high else group for group in expected]

    array_cols, original_store = [], scratch._store

    def store_spy(folder, df):
        array_cols.extend(name for name, dtype in df.dtypes if "array" in dtype)
        return original_store(folder, df)

    monkeypatch.setattr(scratch, "_store", store_spy)
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(edit_groups, "TILE_ROWS", 7)
    monkeypatch.setattr(edit_groups, "TILE_COLUMNS", 16)
    assert dict(edits.find_near_duplicates(table(enumerate(texts))).collect()) == dict(
        enumerate(expected)
    )
    assert 5 < len(set(expected)) < 40 and array_cols == ["buckets", "ends"]


def test_edge_case_documents_are_fingerprinted_and_grouped(odd_documents):
    expected = [
        (doc_id, 1 if doc_id == 2 else doc_id) for doc_id, *_ in EDGE_CASE_DOCUMENTS
    ]
    assert_same_rows(edits.find_near_duplicates(odd_documents).collect(), expected)
    empty_docs = edits.add_fingerprints(odd_documents.filter("doc_id IN (1, 2)"))
    assert empty_docs.columns == odd_documents.columns
    assert {row.fingerprint for row in empty_docs.collect()} == {
        bytes(edits.WALKS * edits.SAMPLES)
    }
