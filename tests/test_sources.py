import gzip
import shutil
import subprocess
import sys
import zipfile
from pathlib import Path
from types import SimpleNamespace

import pytest
from starhouse.model.feeds import (
    FEEDS,
    MEMBER_FEED,
    ORDER_ITEM_FEED,
    PREFERENCE_FEED,
    RECORD_FAULT,
    RECORD_TEXT,
)
from starhouse.operators import lookup
from starhouse.sources import csv_files
from starhouse.sources.csv_feeds import csv_feeds, read_csv_feed, write_csv_feeds
from starhouse.sources.feeds import parquet_feeds
from starhouse.sources.scratch import materialize, create_scratch_folder
from starhouse.sources.warehouse import stamp
from tests.compare import assert_same_rows
from tests.feeds import read_rows, write_feeds
from tests.plans import max_shuffled_rows


def collect_in_feed_order(df) -> list[tuple]:
    return [
        tuple(row[1:])
        for row in df.drop(RECORD_FAULT, RECORD_TEXT).orderBy("feed_pos").collect()
    ]


def test_csv_columns_are_resolved_by_name(spark, tmp_path):
    text = '\ufeffPreference,Note,MemberID\r\n"Lime, ""fresh""",x,007\r\n\r\n c\\o\\ ,,M2\r\n'
    (tmp_path / "preferences.csv").write_bytes(text.encode())
    df = read_csv_feed(spark, str(tmp_path), PREFERENCE_FEED)
    assert collect_in_feed_order(df) == [("007", 'Lime, "fresh"'), ("M2", " c\\o\\ ")]


def test_feed_pos_follows_file_and_line_order_across_input_splits(
    spark, settings, tmp_path
):
    settings(
        {"spark.sql.files.maxPartitionBytes": 700, "spark.sql.files.openCostInBytes": 1}
    )
    folder = tmp_path / "preferences"
    folder.mkdir()
    ids_by_file = {
        "day-9.csv": range(1, 400),
        "day-10.csv.gz": range(400, 420),
        "day-11.csv": range(420, 900),
    }
    for name, ids in ids_by_file.items():
        text = "MemberID,Preference\n" + "".join(
            f"{member_id},x\n" for member_id in ids
        )
        (folder / name).write_bytes(
            gzip.compress(text.encode()) if name.endswith(".gz") else text.encode()
        )
    rows = read_csv_feed(spark, str(tmp_path), PREFERENCE_FEED).collect()
    header_offsets = {
        member_id: offset
        for offset, ids in enumerate(ids_by_file.values(), 1)
        for member_id in ids
    }
    assert sorted((row.feed_pos, int(row.member_id)) for row in rows) == [
        (n + k, n) for n, k in header_offsets.items()
    ]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_csv_records_are_not_truncated_or_split(spark, settings, tmp_path, line_end):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": 1500,
            "spark.sql.files.openCostInBytes": 1,
        }
    )
    # Synthetic records, several of them deliberately malformed.
    records = {
        "O1,Pie,12,50": "surplus_fields",
        'O2,"Two\nLines",3': ("O2", "Two\nLines", "3"),
        'O3,12" Pizza,9': "broken_quotes",
        'O4,"a\n\nb,c,d,e\nO9,Tea,1\n""f""\n","4\n"': (
            "O4",
            'a\n\nb,c,d,e\nO9,Tea,1\n"f"\n',
            "4\n",
        ),
        'O5,"Too\nMany",1,250.00': "surplus_fields",
        'O6,"never closed,1': "broken_quotes",
        "O7,Tea": ("O7", "Tea", None),
        'O8,"Tea"s,1': "broken_quotes",
    }
    (tmp_path / "order_items.csv").write_text(
        "\n".join(["OrderID,ItemName,Price", *30 * [*records]]), newline=line_end
    )
    expected = 30 * [
        (
            (None, None, None, parse_result, text)
            if isinstance(parse_result, str)
            else (*parse_result, None, None)
        )
        for text, parse_result in records.items()
    ]
    rows = (
        read_csv_feed(spark, str(tmp_path), ORDER_ITEM_FEED)
        .orderBy("feed_pos")
        .collect()
    )
    expected_with_line_end = [
        tuple(text and text.replace("\n", line_end) for text in row) for row in expected
    ]
    assert [row[1:] for row in rows] == expected_with_line_end


def test_multiline_parsing_does_not_duplicate_or_shuffle_single_line_records(
    spark, settings, monkeypatch, tmp_path
):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 100)
    expected = [(f"M{n}", "Lime" if n % 10 else "Lime,\nfresh") for n in range(200)]
    records = "".join(
        f'"{member_id}","{preference}"\n' for member_id, preference in expected
    )
    (tmp_path / "preferences.csv").write_text(f"MemberID,Preference\n{records}")
    captured_dfs = []
    feed_df = read_csv_feed(
        spark,
        str(tmp_path),
        PREFERENCE_FEED,
        lambda df: captured_dfs.append(df) or materialize(df),
    )
    assert [row[1:3] for row in sorted(feed_df.collect())] == expected
    assert max_shuffled_rows(feed_df, "feed_pos") == 0
    assert captured_dfs[0].dropna(subset="kept_text").count() == 40


@pytest.mark.parametrize("broadcast_bytes", [lookup.BROADCAST_BYTES, -1])
def test_multiline_records_preserve_embedded_quotes(
    spark, monkeypatch, tmp_path, broadcast_bytes
):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", broadcast_bytes)
    (tmp_path / "preferences.csv").write_bytes(
        b'MemberID,Preference\nM1,"a\n"",b\r\n""""\nc"\n""\n\n"M2",d\n'
    )
    df = read_csv_feed(spark, str(tmp_path), PREFERENCE_FEED)
    assert collect_in_feed_order(df) == [
        ("M1", 'a\n",b\r\n""\nc'),
        (None, None),
        ("M2", "d"),
    ]


def test_rejects_feed_with_missing_column(spark, tmp_path):
    (tmp_path / "preferences.csv").write_text("MemberID,Wish\nM1,Lime\n")
    with pytest.raises(ValueError, match="lacks the columns Preference"):
        read_csv_feed(spark, str(tmp_path), PREFERENCE_FEED)


def test_rejects_feed_files_with_mismatched_headers(spark, tmp_path):
    (tmp_path / "preferences").mkdir()
    (tmp_path / "preferences" / "1.csv").write_text("MemberID,Preference\nM1,Lime\n")
    (tmp_path / "preferences" / "2.csv").write_text("Preference,MemberID\nLime,M2\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_csv_feed(spark, str(tmp_path), PREFERENCE_FEED)


def test_csv_round_trip_preserves_feeds(spark, awkward_feeds, tmp_path):
    write_csv_feeds(spark, parquet_feeds(spark, awkward_feeds), str(tmp_path))
    read_feed = csv_feeds(spark, str(tmp_path))
    for feed in FEEDS:
        expected = [
            tuple(value or None for value in row)
            for row in read_rows(awkward_feeds, feed.name)
        ]
        assert collect_in_feed_order(read_feed(feed)) == expected


def test_csv_round_trip_preserves_leading_and_trailing_newlines_and_quotes(
    spark, tmp_path
):
    rows = [
        (text, text)
        for text in ("a\r", "\r", "\n", "a\n", "\na", '"\n"', "\r\n", '",\n,"')
    ]
    read_feed = parquet_feeds(
        spark, write_feeds(tmp_path / "feeds", preference_feed=rows)
    )
    write_csv_feeds(spark, read_feed, str(tmp_path), [PREFERENCE_FEED])
    assert (
        collect_in_feed_order(read_csv_feed(spark, str(tmp_path), PREFERENCE_FEED))
        == rows
    )


def test_signup_files_are_parsed_with_per_file_headers(spark, tmp_path):
    (tmp_path / "a b+c.csv").write_bytes(
        b'\xef\xbb\xbfName,Id\r\n\r\n"Lee, Ann",M1\r\n"open,M2\r\nN/A\r\n'
    )
    (tmp_path / "d.csv").write_bytes(b"Id,JoinDate\nM3,1/1/2023\nM4,1/1/2023,spare")
    records_df = csv_files.parse_records(
        csv_files.read_lines(spark, str(tmp_path)), MEMBER_FEED
    )
    assert_same_rows(
        records_df.select(
            "file_name",
            "record_no",
            "malformed",
            "member_id",
            "member_name",
            "join_date",
        ).collect(),
        [
            ("a b+c.csv", 1, False, "M1", "Lee, Ann", None),
            ("a b+c.csv", 2, True, None, None, None),
            ("a b+c.csv", 3, False, None, None, None),
            ("d.csv", 1, False, "M3", None, "1/1/2023"),
            ("d.csv", 2, True, None, None, None),
        ],
    )


def test_scratch_folder_is_created_in_checkpoint_dir(spark):
    assert Path(create_scratch_folder(spark, "test")).parent == Path(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    stub_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(stub_spark, "test")


# Stub JDBC driver that throws on connect to show that it was called.
STUB_DRIVER = """
public class Stub extends org.apache.derby.jdbc.EmbeddedDriver {
    public boolean acceptsURL(String url) { return url.startsWith("jdbc:stub:"); }
    public java.sql.Connection connect(String url, java.util.Properties settings) throws java.sql.SQLException {
        throw new java.sql.SQLException("reached by " + settings.getProperty("user"));
    }
}"""
STUB_JOB = """
import sys
from starhouse.session import create_session
from starhouse.sources.database import Database
spark = create_session("local[1]", {"spark.jars": sys.argv[1]})
for properties in {"user": "search"}, {"user": "name", "driver": "Stub"}:
    try:
        Database(spark, "jdbc:stub:none", properties).create_tables()
    except Exception as error:
        print(error)
"""


@pytest.mark.skipif(not shutil.which("javac"), reason="needs a Java compiler")
def test_jdbc_driver_is_loaded_from_spark_jars(spark, tmp_path):
    (tmp_path / "Stub.java").write_text(STUB_DRIVER)
    class_path = spark._jvm.java.lang.System.getProperty("java.class.path")
    subprocess.run(
        ["javac", "-proc:none", "-cp", class_path, tmp_path / "Stub.java"],
        check=True,
        timeout=120,
    )
    with zipfile.ZipFile(tmp_path / "stub.jar", "w") as jar:
        jar.write(tmp_path / "Stub.class", "Stub.class")
        jar.writestr("META-INF/services/java.sql.Driver", "Stub")
    command = [sys.executable, "-c", STUB_JOB, tmp_path / "stub.jar"]
    output = subprocess.check_output(
        command, cwd=Path(__file__).parents[1], text=True, timeout=300
    )
    assert "reached by search" in output and "reached by name" in output
