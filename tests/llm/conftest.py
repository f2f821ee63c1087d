import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import DOCUMENT_SCHEMA, EDGE_CASE_DOCUMENTS


@pytest.fixture(scope="session")
def table(spark, tmp_path_factory):
    """Return a DataFrame factory that round-trips rows through Parquet, so test inputs need no Python worker."""

    def create_df(rows, schema: dict[str, pa.DataType] = DOCUMENT_SCHEMA):
        path = tmp_path_factory.mktemp("table") / "rows.parquet"
        pq.write_table(
            pa.Table.from_pylist(
                [dict(zip(schema, row)) for row in rows], pa.schema(schema)
            ),
            path,
        )
        return spark.read.parquet(str(path))

    return create_df


@pytest.fixture(scope="session")
def odd_documents(table):
    """Return the edge-case documents with extra columns whose names collide with those the operators use."""
    colliding_cols = [
        "row",
        "document",
        "lines",
        "kept",
        "node",
        "size",
        "score",
        "fingerprint",
        "n_tokens",
        "ids",
        "a.b",
    ]
    return table(EDGE_CASE_DOCUMENTS).selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in colliding_cols)
    )


@pytest.fixture(scope="session")
def sample_documents(small_feeds) -> list[tuple]:
    rows = pq.read_table(
        Path(small_feeds, "documents.parquet"), columns=list(DOCUMENT_SCHEMA)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            "Set TOKENIZER_DIR to the folder that holds the tokenizers' files",
            pytrace=False,
        )
    return Path(os.environ["TOKENIZER_DIR"])
