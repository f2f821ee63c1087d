"""Run a user-supplied Spark SQL script against the warehouse tables."""

import re
from dataclasses import dataclass
from importlib.resources import files as package_files
from itertools import chain, count

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, monotonically_increasing_id, struct, to_json
from pyspark.sql.types import StructType

from starhouse.operators.frames import empty_df, union_all
from starhouse.operators.running import number_rows
from starhouse.sources import files
from starhouse.sources.csv_feeds import CSV_DIALECT
from starhouse.sources.scratch import Store, temporary_tables
from starhouse.sources.warehouse import Warehouse

# Semicolons inside comments or quoted text do not terminate a statement.
_COMMENT = r"--[^\n]*|/\*.*?\*/"
_QUOTED = r"""\b[rR]'[^']*'|'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|`[^`]*`"""
_STATEMENT = re.compile(rf"(?:{_COMMENT}|{_QUOTED}|[^;])+", re.DOTALL)
_NAME = re.compile(r"^\s*--\s*name:\s*([A-Za-z0-9_]+)", re.MULTILINE)

RESULT_FORMATS = {"parquet": {}, "csv": {**CSV_DIALECT, "multiLine": True}}
ROW_NUMBER = "row_no"


@dataclass(frozen=True)
class Statement:
    """A single SQL statement in a script, numbered from 1."""

    number: int
    name: str
    text: str

    @property
    def label(self) -> str:
        return f"{self.number:02d}_{self.name}"


def standard_script() -> str:
    """Return the Spark SQL for the four standard reports, which also serves as a template for custom scripts."""
    return (
        package_files(__package__)
        .joinpath("standard_reports.sql")
        .read_text(encoding="utf-8")
    )


def split_statements(script: str) -> list[Statement]:
    """Split a script on semicolons. A ``-- name: <word>`` comment names the statement that contains it."""
    segments = _STATEMENT.findall(script)
    sql_texts = [
        segment.strip()
        for segment in segments
        if re.sub(_COMMENT, "", segment, flags=re.DOTALL).strip()
    ]
    return [
        Statement(
            number,
            name_match[1] if (name_match := _NAME.search(text)) else "result",
            text,
        )
        for number, text in enumerate(sql_texts, start=1)
    ]


def run_script(
    warehouse: Warehouse, script: str, output_dir: str, result_format: str = "parquet"
) -> dict[Statement, DataFrame]:
    """Run the statements in order, write each result to ``<output_dir>/<number>_<name>`` and read it back.

    Results are written by the executors, so they can be any size. Existing output is never overwritten.
    A leading ``row_no`` column preserves row order, and duplicate column names get a numeric suffix.
    Statements with no result set, such as view definitions, write nothing.
    """
    statements = split_statements(script)
    if not statements:
        raise ValueError("The script holds no statement")
    spark = warehouse.spark
    options = RESULT_FORMATS[result_format]
    results = {}
    warehouse.register_views()
    for statement in statements:
        try:
            result = spark.sql(statement.text)
            if result.columns:
                output_path = files.join(output_dir, statement.label)
                with temporary_tables(spark) as materialize:
                    result = _with_row_numbers(result, materialize)
                    result.write.save(output_path, result_format, **options)
                results[statement] = spark.read.load(
                    output_path, result_format, result.schema, **options
                )
        except PySparkException as error:
            error.add_note(f"In statement {statement.label} of the script")
            raise
    return results


def as_json_rows(spark: SparkSession, results: dict[Statement, DataFrame]) -> DataFrame:
    """Union results of any schema as ``statement_no``, ``statement_name``, ``row_no`` and a JSON ``result_row``."""
    schema = StructType.fromDDL(
        f"statement_no int, statement_name string, {ROW_NUMBER} bigint, result_row string"
    )
    row_json = to_json(
        struct("*").dropFields(ROW_NUMBER), {"ignoreNullFields": "false"}
    )
    json_dfs = [
        df.select(
            lit(statement.number), lit(statement.name), ROW_NUMBER, row_json
        ).toDF(*schema.names)
        for statement, df in results.items()
    ]
    return union_all([empty_df(spark, schema), *json_dfs])


def _with_row_numbers(df: DataFrame, materialize: Store) -> DataFrame:
    """Add 1-based row numbers in the existing row order and make column names unique, ignoring case."""
    names = [ROW_NUMBER]
    for name in df.columns:
        used_names = {existing.lower() for existing in names}
        candidates = chain([name], (f"{name}_{suffix}" for suffix in count(2)))
        names.append(
            next(
                candidate
                for candidate in candidates
                if candidate.lower() not in used_names
            )
        )
    temp_names = [f"column_{index}" for index in range(len(df.columns))]
    indexed = materialize(
        df.toDF(*temp_names).withColumn("place", monotonically_increasing_id())
    )
    return (
        number_rows(indexed, ROW_NUMBER, "place")
        .orderBy(ROW_NUMBER)
        .select(ROW_NUMBER, *temp_names)
        .toDF(*names)
    )
