import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from starhouse.llm import jobs
from starhouse.llm.token_counts import count_batch_tokens, count_tokens
from starhouse.llm.transducer import Transducer
from tests.compare import assert_same_rows

FRAGMENTS = [
    " ",
    "  ",
    "▁",
    "a",
    "the",
    "ing",
    "-",
    "=",
    "\n",
    "é",
    "ab",
    "1",
    "</s>",
    "<0x0A>",
    "日本",
    "😀",
    "при",
]


@pytest.fixture(scope="module")
def model_file(tokenizer_dir):
    return str(tokenizer_dir / jobs.COUNTING_TOKENIZER)


@pytest.fixture(scope="module")
def true_count(model_file):
    model = SentencePieceProcessor(model_file=model_file)
    return lambda text: len(model.encode(text or ""))


@pytest.fixture(scope="module")
def transducer(model_file):
    return Transducer(model_file, max_transitions=500)


def test_corpus_token_counts_match_reference_tokenizer(
    spark, small_feeds, sample_documents, true_count
):
    expected = [
        (doc_id, len(text.encode()), n := true_count(text), n > 4096)
        for doc_id, text, *_ in sample_documents
    ]
    assert_same_rows(jobs.token_counts(spark, small_feeds).collect(), expected)


def test_preserves_rows_and_columns_for_edge_case_documents(
    odd_documents, model_file, true_count
):
    result = count_tokens(odd_documents, model_file)
    assert result.columns == odd_documents.columns
    assert [row.n_tokens for row in result.collect()] == [
        true_count(row.text) for row in odd_documents.collect()
    ]


repeated_fragments = st.tuples(
    st.sampled_from(FRAGMENTS) | st.text(max_size=4),
    st.sampled_from([1, 1, 1, 2, 3, 17, 150]),
)


@settings(max_examples=40, deadline=None, derandomize=True)
@given(
    st.lists(st.lists(repeated_fragments, max_size=12), max_size=4),
    st.sampled_from([50, 128, 10_000]),
)
def test_counts_are_invariant_to_splitting_and_transition_table_resets(
    transducer, true_count, text_specs, section_chars
):
    texts = [
        "".join(fragment * repeats for fragment, repeats in spec) for spec in text_specs
    ]
    assert count_batch_tokens(
        transducer, pa.array(texts, pa.string()), section_chars
    ).tolist() == [*map(true_count, texts)]


def test_preserves_token_alignment_in_long_periodic_texts(transducer, true_count):
    texts = [
        prefix + pattern * 20_000
        for prefix in ("", "xyz")
        for pattern in (" ", "-", "a", "the", "=-")
    ]
    assert count_batch_tokens(transducer, pa.array(texts)).tolist() == [
        *map(true_count, texts)
    ]
