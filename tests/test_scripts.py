import pytest
from pyspark.sql.functions import from_json

from starhouse.crosscheck import crosscheck_sql
from starhouse.reports import jobs
from starhouse.reports.scripts import as_json_rows, run_script, split_statements
from tests.compare import assert_matches_sql, assert_same_rows


def test_split_statements_ignores_semicolons_in_quotes_and_comments():
    script = r"""
        -- name: first
        SELECT ';', 'it\'s;', "a;b", r'\' AS `c;d`; ;
        /* don't; stop */ SELECT 2 -- nor; here
        ;
        -- only a remark;
    """
    first, second = split_statements(script)
    assert (first.number, first.name, second.number, second.name) == (
        1,
        "first",
        2,
        "result",
    )
    assert first.text.endswith("`c;d`") and second.text.endswith("nor; here")


def test_run_script_rejects_script_without_statements(warehouse):
    with pytest.raises(ValueError, match="no statement"):
        run_script(warehouse, "-- nothing yet", "unused")


def test_default_script_produces_standard_reports(spark, awkward_feeds, tmp_path):
    results_df = jobs.run_warehouse_sql(spark, awkward_feeds, output_dir=str(tmp_path))
    statements = (
        results_df.select("statement_no", "statement_name").distinct().collect()
    )
    assert len(statements) == 4
    for number, name in statements:
        written_df = spark.read.parquet(str(tmp_path / f"{number:02}_{name}")).drop(
            "row_no"
        )
        assert_matches_sql(written_df, crosscheck_sql("reports", name), awkward_feeds)
        parsed_df = results_df.filter(f"statement_no = {number}").select(
            from_json("result_row", written_df.schema)
        )
        assert_same_rows([row for (row,) in parsed_df.collect()], written_df.collect())
