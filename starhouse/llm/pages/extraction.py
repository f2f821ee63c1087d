"""Train the content extraction model on labelled pages and apply it to a DataFrame of HTML pages."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, lit, pmod, xxhash64

from starhouse.llm.documents import text_or_empty
from starhouse.llm.pages.blocks import parse_page
from starhouse.llm.pages.features import Outline
from starhouse.llm.pages.layouts import labelled_page
from starhouse.llm.pages.tree_model import (
    CONTENT,
    WEIGHTS_SHAPE,
    Forest,
    fit,
    ground_truth_states,
)
from starhouse.llm.workers import ship_library, slice_by_bytes

_PAGES_PER_SHARD = 500
_PAGES_PER_STEP = 25
_BATCH_BYTES = 1 << 20


def generate_synthetic_pages(spark: SparkSession, num_pages: int = 3000) -> DataFrame:
    """Generate labelled pages (``html``, ``text``) with synthetic layouts. Union them with your own, if available."""
    ship_library(spark)

    @arrow_udf("html string, text string")
    def generate_page_udf(seeds: pa.Array) -> pa.Array:
        return pa.array(
            map(labelled_page, seeds.to_pylist()),
            pa.struct({"html": pa.string(), "text": pa.string()}),
        )

    return (
        spark.range(num_pages)
        .select(generate_page_udf("id").alias("page"))
        .select("page.*")
    )


def train(labelled_pages: DataFrame, max_pages: int = 20_000) -> np.ndarray:
    """Fit the model weights on pages with an ``html`` column and their main ``text``, one block per line.

    Each task fits a model on one shard of the pages, then the weights are averaged (Mann et al., 2009).

    Args:
        max_pages: Training sample size limit. Larger inputs are downsampled by hash to roughly this many pages.
    """
    ship_library(labelled_pages.sparkSession)
    num_pages = labelled_pages.count()
    if not num_pages:
        raise ValueError("There is no labelled page to learn from")
    pages = labelled_pages.select(
        text_or_empty("html").alias("html"), text_or_empty().alias("text")
    )
    if num_pages > max_pages:
        pages = pages.filter(pmod(xxhash64("html"), lit(num_pages)) < max_pages)
    shard_id = pmod(
        F.hash("html"), lit(-(-min(num_pages, max_pages) // _PAGES_PER_SHARD))
    )
    models = (
        pages.withColumn("shard", shard_id)
        .groupBy("shard")
        .applyInArrow(_fit_shard, "shard int, weights binary")
    )
    return np.mean(
        [np.frombuffer(row.weights) for row in sorted(models.collect())], axis=0
    ).reshape(WEIGHTS_SHAPE)


def extract_text(pages: DataFrame, weights: np.ndarray) -> DataFrame:
    """Add or replace ``text`` with the blocks of each full ``html`` page whose content probability exceeds 0.5.

    Blocks are joined with newlines in document order. Null, empty and boilerplate-only pages produce an
    empty string. Pages are processed independently, without a shuffle.
    """
    ship_library(pages.sparkSession)

    @arrow_udf("string")
    def extract_text_udf(htmls: pa.Array) -> pa.Array:
        texts = (
            text
            for batch_slice in slice_by_bytes(htmls, _BATCH_BYTES)
            for text in extract_main_texts(htmls[batch_slice].to_pylist(), weights)
        )
        return pa.array(texts, pa.string())

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for each reference to its result.
    return pages.withColumn(
        "text", extract_text_udf.asNondeterministic()(text_or_empty("html"))
    )


def extract_main_texts(htmls: list[str], weights: np.ndarray) -> Iterator[str]:
    """Yield the main text of each page in a batch."""
    outlines = [Outline(parse_page(html)) for html in htmls]
    has_text = any(outline.shown for outline in outlines)
    content_flags = iter(
        Forest.of_pages(outlines).marginals(weights)[0][:, CONTENT] > 0.5
        if has_text
        else ()
    )
    for outline in outlines:
        blocks = (
            outline.nodes[index].text
            for index, is_content in zip(outline.shown, content_flags)
            if is_content
        )
        yield "\n".join(filter(None, blocks))


def _fit_shard(pages: pa.Table) -> pa.Table:
    training_batches = []
    for batch in pages.sort_by(
        [("html", "ascending"), ("text", "ascending")]
    ).to_batches(_PAGES_PER_STEP):
        outlines = [Outline(parse_page(html)) for html in batch["html"].to_pylist()]
        states = [
            state
            for page in zip(outlines, batch["text"].to_pylist())
            for state in ground_truth_states(*page)
        ]
        if states:
            training_batches.append((Forest.of_pages(outlines), np.array(states)))
    return pa.table(
        {"shard": pages["shard"][:1], "weights": [fit(training_batches).tobytes()]}
    )
