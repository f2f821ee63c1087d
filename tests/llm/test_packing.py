import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from starhouse.llm import jobs, packing, token_ids
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_DOCUMENTS


def sequence_lengths(rows: list, capacity: int) -> list[int]:
    """Return the token count of each sequence, asserting that it fits within capacity with no gaps or overlaps."""
    end_offsets = defaultdict(int)
    for row in sorted(rows, key=lambda row: (row.offset, row.length or 0)):
        assert row.offset == end_offsets[row.sequence_id]
        end_offsets[row.sequence_id] += row.length or 0
    assert max(end_offsets.values()) <= capacity
    return list(end_offsets.values())


def expected_pieces(
    documents: list[tuple], tokenizer_file, max_length: int
) -> list[tuple]:
    tokenizer = Tokenizer.from_file(str(tokenizer_file))
    pieces = []
    for doc_id, text, *_ in documents:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for start in range(0, len(ids), max_length):
            piece_ids = ids[start : start + max_length]
            pieces.append(
                (
                    doc_id,
                    start // max_length,
                    start,
                    len(piece_ids),
                    piece_ids.tobytes(),
                )
            )
    return pieces


def test_packs_entire_corpus_into_near_minimal_sequence_count(
    spark, small_feeds, sample_documents, tokenizer_dir
):
    rows = jobs.packed_sequences(spark, small_feeds).collect()
    pieces = expected_pieces(
        sample_documents, tokenizer_dir / jobs.PACKING_TOKENIZER, 2048
    )
    assert_same_rows(
        [row[:5] for row in rows],
        [(*piece[:4], zlib.crc32(piece[4])) for piece in pieces],
    )
    lengths = sequence_lengths(rows, 2048)
    assert len(lengths) <= sum(lengths) / 2048 + 2


@pytest.mark.parametrize(
    ("name", "by_word"), [(jobs.PACKING_TOKENIZER, True), ("byte_bpe_50k.json", False)]
)
def test_edge_case_documents_round_trip_through_packing(
    spark, odd_documents, tokenizer_dir, name, by_word
):
    packed_df = packing.pack_documents(
        odd_documents,
        token_ids.DocumentChunker(spark, tokenizer_dir / name, 500, 0, by_word),
    )
    sequences = {
        row.sequence_id: row.ids
        for row in packing.assemble_sequences(packed_df).collect()
    }
    unpacked = [
        (*row[:4], sequences[row.sequence_id][4 * row.offset :][: 4 * row.length])
        for row in packed_df.collect()
    ]
    assert_same_rows(
        unpacked, expected_pieces(EDGE_CASE_DOCUMENTS, tokenizer_dir / name, 500)
    )


def test_word_cache_eviction_does_not_change_token_ids(
    sample_documents, tokenizer_dir, monkeypatch
):
    monkeypatch.setattr(token_ids, "_REMEMBERED_WORDS", 300)
    path = tokenizer_dir / jobs.PACKING_TOKENIZER
    word_encoder = token_ids._WordEncoder(path)
    reference_encoder = token_ids._Encoder(path)
    for start in range(0, 30, 3):
        texts = pa.array([row[1] for row in sample_documents])[start : start + 5]
        assert word_encoder.encode(texts) == reference_encoder.encode(texts)


def test_merges_underfilled_bins_across_partitions_iteratively(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_ITEMS", 6)
    pieces = spark.range(20, numPartitions=20).selectExpr(
        "nullif(10, id) AS length", "'own' AS item", "7 AS offset"
    )
    rows = packing.pack(pieces, 200).collect()
    assert (
        sequence_lengths(rows, 200) == [190]
        and [row.item for row in rows] == ["own"] * 20
    )


def test_best_fit_chooses_fullest_bin_with_enough_capacity():
    sizes = random.Random(1).choices(range(101), k=400)
    free_capacities = []
    for size in sorted(sizes, reverse=True):
        best_capacity = min(
            (capacity for capacity in free_capacities if capacity >= size), default=None
        )
        if best_capacity is not None:
            free_capacities.remove(best_capacity)
        free_capacities.append((100 if best_capacity is None else best_capacity) - size)
    assert sorted(
        100 - np.bincount(packing.best_fit(np.array(sizes), 100)[0], sizes)
    ) == sorted(free_capacities)
    with pytest.raises(ValueError, match="between 0 and 100"):
        packing.best_fit(np.array([101]), 100)
