"""Jobs that run the corpus operators with production settings, given a Spark session and a folder of Parquet tables."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, lit, lower, lpad

from starhouse.llm import (
    edit_fingerprints,
    language_id,
    line_dedup,
    mixing,
    neighbours,
    packing,
    simhash,
)
from starhouse.llm.documents import text_or_empty
from starhouse.llm.pages import extraction
from starhouse.llm.token_counts import count_tokens
from starhouse.llm.token_ids import DocumentChunker
from starhouse.sources import files

PACKING_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0

COUNTING_TOKENIZER = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096

SOURCE_WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
MAX_REPEATS = 2

SIMHASH_SHINGLE_WORDS = 4
SIMHASH_DISTANCE = 4

NEIGHBOURS = 20
QUERY_ID_STEP = 20


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read ``<table_name>.parquet`` from a folder."""
    return spark.read.parquet(files.join(folder, f"{table_name}.parquet"))


def build_standard_chunker(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> DocumentChunker:
    """Build a chunker that tokenizes documents and splits them into chunks that fit a training sequence."""
    tokenizer_path = _tokenizer_file(tokenizer_dir, PACKING_TOKENIZER)
    return DocumentChunker(
        spark, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT, by_word=True
    )


def plan_standard_mix(documents: DataFrame) -> DataFrame:
    """Plan a data mix 1.5 times the size of the corpus, with source weights cycling through 5, 2, 1."""
    return mixing.plan_mix(
        documents, mixing.cyclic_weights(SOURCE_WEIGHTS), MIX_SHARE, MAX_REPEATS
    )


def packed_sequences(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document chunks into 2,048-token sequences, returning each chunk's position and token id checksum."""
    chunks = build_standard_chunker(spark, tokenizer_dir).pieces(
        read_table(spark, folder, "documents")
    )
    return packing.pack(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def edit_distance_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a group of near duplicates by character-level edit distance."""
    return edit_fingerprints.find_near_duplicates(
        read_table(spark, folder, "documents")
    )


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding a third of the documents out of training to measure accuracy."""
    held_out = coalesce(crc32(col("doc_id").cast("string")) % 3 == 1, lit(False))
    documents = read_table(spark, folder, "documents").select(
        "doc_id", "text", "lang", held_out.alias("held_out")
    )
    filters = language_id.train_filters(documents.filter("NOT held_out"))
    return language_id.identify_languages(documents, filters).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words that the standard mix samples from each document."""
    return plan_standard_mix(read_table(spark, folder, "documents")).drop("document")


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines from each document that are exact or near duplicates of earlier lines in the corpus."""
    return line_dedup.dedup_lines(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page, using a model trained on the library's labelled synthetic pages."""
    weights = extraction.train(extraction.generate_synthetic_pages(spark))
    pages = extraction.extract_text(read_table(spark, folder, "pages"), weights)
    return pages.selectExpr("page_id", "url", "text", "bigint(length(text)) AS n_chars")


def token_counts(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed the 4,096-token context window."""
    documents = read_table(spark, folder, "documents").select(
        "doc_id", text_or_empty().alias("text")
    )
    counts = count_tokens(documents, _tokenizer_file(tokenizer_dir, COUNTING_TOKENIZER))
    return counts.selectExpr(
        "doc_id",
        "bigint(octet_length(text)) AS n_bytes",
        "n_tokens",
        f"n_tokens > {CONTEXT_TOKENS} AS over_limit",
    )


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every embedding whose id is divisible by 20."""
    index = neighbours.build_index(read_table(spark, folder, "embeddings"))
    return neighbours.search(
        index, index.filter(col("vec_id") % QUERY_ID_STEP == 0), NEIGHBOURS
    )


def simhash_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's SimHash fingerprint and its group of near duplicates."""
    groups = simhash.near_duplicates(
        read_table(spark, folder, "documents"), SIMHASH_SHINGLE_WORDS, SIMHASH_DISTANCE
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def _tokenizer_file(folder: str | None, filename: str) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], filename)
