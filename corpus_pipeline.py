"""Five-stage pipeline from raw documents to packed training sequences, with output materialized between stages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, lit, struct

from starhouse.llm import jobs, language_id, line_dedup, mixing, packing, simhash
from starhouse.llm.documents import WHITE_SPACE
from starhouse.llm.steps import stored_steps

# Minimum fraction of common n-grams (excluding single letters) for a text to match a trained language.
MIN_LANGUAGE_SCORE = 0.3


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train language filters on the labelled documents and drop documents that match no language.

    Documents with null text or no letters are also dropped. If there are no labels, the input is returned unchanged.
    """
    filters = language_id.train_filters(docs)
    if not filters.languages:
        return docs
    df = docs.select("text", struct("*").alias("row"))
    scored_df = language_id.identify_languages(df, filters, single_letters=False)
    return scored_df.filter(col("score") >= MIN_LANGUAGE_SCORE).select("row.*")


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates of earlier lines in the corpus, and drop documents left empty as a result."""
    metadata = struct("*").withField("text", lit("")).alias("row")
    df = line_dedup.dedup_lines(docs.select("doc_id", "text", metadata))
    df = df.filter((col("n_removed") == 0) | col("text").rlike(f"[^{WHITE_SPACE}]"))
    df = df.select(col("row").withField("text", col("text")).alias("row")).select(
        "row.*"
    )
    return df.withColumn("n_chars", length("text").cast("long"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents by SimHash similarity, keeping the smallest id in each cluster."""
    return simhash.drop_near_duplicates(
        docs, jobs.SIMHASH_SHINGLE_WORDS, jobs.SIMHASH_DISTANCE
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight; copies keep their ``doc_id``."""
    return mixing.apply_mix(docs, jobs.plan_standard_mix(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and pack its chunks, with their token ids, into training sequences."""
    packed_df = packing.pack_documents(
        docs, jobs.build_standard_chunker(spark)
    ).withColumn("ids_crc32", crc32("ids"))
    return packed_df.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed chunks."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    with stored_steps(spark) as store:
        for _, stage in upstream_stages:
            docs = store(stage(spark, docs, sf_dir))
        # Packing materializes its own result, so the intermediate tables can be dropped on exit.
        return final_stage(spark, docs, sf_dir)
