import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from starhouse.concurrency import map_concurrently
from starhouse.llm import jobs
from starhouse.sources.scratch import materialize
from tests.llm.corpus import DOCUMENT_SCHEMA, EDGE_CASE_DOCUMENTS
from tests.llm.test_neighbours import EMBEDDING_SCHEMA

FOREIGN, COPY, REWRAPPED, WITH_BORROWED_LINE = range(1000, 1004)


@pytest.fixture(scope="module")
def original(sample_documents):
    return max(sample_documents[10:], key=lambda row: len(set(row[1].split())))


@pytest.fixture(scope="module")
def stages(spark, table, sample_documents, original):
    """Return the input rows and each stage's output for the sample corpus with synthetic documents injected."""
    words = original[1].split()
    unique_line = " ".join(random.Random(16).sample(words, 80))
    injected_docs = [
        (FOREIGN, "Ни одного знакомого слова здесь нет.", None, "src1"),
        (COPY, *original[1:]),
        (REWRAPPED, "\t".join(words), *original[2:]),
        (
            WITH_BORROWED_LINE,
            max(original[1].split("\n"), key=len) + "!\n" + unique_line,
            *original[2:],
        ),
    ]
    stage_dfs = [
        table(sample_documents[10:] + injected_docs + EDGE_CASE_DOCUMENTS).selectExpr(
            "*", "bigint(length(text)) AS n_chars"
        )
    ]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], "unused")))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    return [df.collect() for df in stage_dfs]


def test_each_filter_removes_its_injected_test_data(stages, original):
    ids = [{row.doc_id for row in rows} for rows in stages]
    assert (
        {FOREIGN, 1, 2, 3, 4}
        <= ids[0] - ids[1]
        <= {FOREIGN, *(row[0] for row in EDGE_CASE_DOCUMENTS)}
    )
    assert COPY in ids[1] - ids[2]
    assert REWRAPPED in ids[2] - ids[3] and original[0] in ids[3]
    (deduped_doc,) = (row for row in stages[3] if row.doc_id == WITH_BORROWED_LINE)
    assert len(deduped_doc.text.split()) == 80 and deduped_doc.n_chars == len(
        deduped_doc.text
    )


def test_drops_unknown_languages_in_known_script_and_keeps_short_clean_texts(
    spark, table, medium_feeds
):
    # Synthetic samples: Italian, Finnish, Indonesian and a hex dump.
    unknown_texts = [
        "La mattina siamo andati al mercato per comprare verdure e pesce fresco, poi la nonna ha cucinato per tutti.",
        "Aamulla kävelimme järven rantaan ja katselimme, kuinka sumu nousi hitaasti veden yltä.",
        "Setelah pulang, nenek memasak makanan kesukaan kami sambil bercerita tentang masa kecilnya di desa.",
        random.Random(1).randbytes(300).hex(" "),
    ]
    corpus_rows = (
        jobs.read_table(spark, medium_feeds, "documents")
        .select(*DOCUMENT_SCHEMA)
        .collect()
    )
    prefixes = [
        row.text.split()[: 1 + row.doc_id % 5] for row in corpus_rows[:200] if row.text
    ]
    short_texts = [" ".join(words) for words in prefixes if "".join(words).isalpha()]
    docs = table(corpus_rows + [(-1, text) for text in unknown_texts + short_texts])
    filtered_df = corpus_pipeline.keep_known_languages(spark, docs, "unused").filter(
        "doc_id = -1"
    )
    assert len(short_texts) > 100 and Counter(
        row.text for row in filtered_df.collect()
    ) == Counter(short_texts)


def test_detects_ideographic_language_from_character_unigrams(spark, table):
    # Synthetic texts drawn from enough ideographs that character trigrams rarely repeat.
    rng = random.Random(17)
    texts = [
        "".join(map(chr, rng.choices(range(0x4E00, 0x5000), k=400))) for _ in range(21)
    ]
    unlabelled = (20, texts[0][:60] + texts[20])
    docs = table(
        [(doc_id, text, "zh") for doc_id, text in enumerate(texts[:20])] + [unlabelled]
    )
    assert corpus_pipeline.keep_known_languages(spark, docs, "unused").count() == 21


def test_mix_upsamples_documents_and_every_copy_is_packed(stages):
    words_before, words_after = (
        sum(len(row.text.split()) for row in rows) for rows in stages[3:5]
    )
    assert words_after == pytest.approx(1.5 * words_before, rel=0.2) and set(
        stages[4]
    ) <= set(stages[3])
    assert Counter(row.doc_id for row in stages[5] if row.piece == 0) == Counter(
        row.doc_id for row in stages[4]
    )


def test_empty_tables_give_empty_results(spark, tmp_path):
    for name, schema in ("documents", DOCUMENT_SCHEMA), (
        "embeddings",
        EMBEDDING_SCHEMA,
    ):
        pq.write_table(pa.schema(schema).empty_table(), tmp_path / f"{name}.parquet")
    other_jobs = [
        jobs.predicted_languages,
        jobs.token_counts,
        jobs.nearest_neighbours,
        jobs.edit_distance_duplicates,
    ]
    results = map_concurrently(
        spark,
        [corpus_pipeline.run, *other_jobs],
        lambda job: job(spark, str(tmp_path)).collect(),
    )
    assert not any(results.values())
