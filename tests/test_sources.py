"""Tests for reading inputs and writing outputs."""

import csv
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ratingloom.errors import (
    DataError,
    MalformedCsvError,
    MissingInputError,
    SchemaError,
)
from ratingloom.queries import ingestion
from ratingloom.sources import inbox
from ratingloom.sources.csv_files import read_csv, write_csv, write_csv_files
from ratingloom.sources.dataset import Dataset
from ratingloom.sources.store import Table
from tests.support import run_reference_sql, collect_sorted

INBOX_SCHEMA = "file_id bigint, feed string, received_at timestamp_ntz, csv_text string"


def test_read_csv_resolves_columns_by_name_and_preserves_text(spark, tmp_path):
    path = tmp_path / "odd name.csv"
    path.write_text(
        '\N{BOM}pages,title,book_id,price.net,note\n10," Мир, ""том""\n1",7,1,x\\\n20,NA,3,NaN,\n'
    )
    df = read_csv(spark, path, {"book_id": "int", "title": "string"})
    assert [dtype for _, dtype in df.dtypes] == [
        "bigint",
        "string",
        "int",
        "double",
        "string",
    ]
    assert collect_sorted(df) == [
        (10, ' Мир, "том"\n1', 7, 1.0, "x\\"),
        (20, None, 3, None, None),
    ]


def test_invalid_cast_fails_job(spark, tmp_path):
    (tmp_path / "users.csv").write_text("user_id,gender,age\n1,2,18+\n")
    with pytest.raises(
        DataError, match=r"Column age holds a cell that is not a valid float: 18\+"
    ):
        Dataset(spark, tmp_path)["users"].collect()


def test_row_order_is_preserved_across_file_splits(spark, settings, tmp_path):
    user_ids = [(i * 7919) % 5003 for i in range(5_000)]
    (tmp_path / "test.csv").write_text(
        "book_id,user_id\n" + "".join(f"1,{user_id}\n" for user_id in user_ids)
    )
    settings({"spark.sql.files.maxPartitionBytes": "3000"})
    assert collect_sorted(
        Dataset(spark, tmp_path)["test_pairs"], "row_ord", "user_id"
    ) == list(enumerate(user_ids, start=1))


# The malformed files in these tests are synthetic.
@pytest.mark.parametrize("multiline", [False, True])
@pytest.mark.parametrize(
    "lines",
    [
        "1,a\n2,first part, second part\n",
        "1,a,\n",
        '1,"a",,b\n',
        '1,"unclosed\n2,b\n3,c\n',
        '1,"unclosed\n2,"b"\n3,c\n',
        '1,"a"\n2,"cut off',
        '1,"a"b\n',
    ],
)
def test_read_csv_rejects_extra_fields_and_malformed_quoting(
    spark, tmp_path, lines, multiline
):
    (tmp_path / "broken.csv").write_text(f"book_id,description\n{lines}")
    with pytest.raises(MalformedCsvError, match="broken.csv"):
        read_csv(spark, tmp_path / "broken.csv", multiline=multiline)


@pytest.mark.parametrize("multiline", [False, True])
def test_read_csv_accepts_short_records_and_quotes_in_unquoted_fields(
    spark, tmp_path, multiline
):
    (tmp_path / "loose.csv").write_text(
        'id,note\r\n1\r\n\r\n2,"a, ""b"","\r\n3,""\r\n4,a 5" disk\r\n', newline=""
    )
    df = read_csv(spark, tmp_path / "loose.csv", multiline=multiline)
    assert collect_sorted(df) == [
        (1, None),
        (2, 'a, "b",'),
        (3, None),
        (4, 'a 5" disk'),
    ]


def test_write_csv_produces_single_file_that_round_trips_in_order(
    spark, settings, tmp_path
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = (
        spark.range(300)
        .selectExpr("-id AS row_ord", "id", """concat(' a,"', id, '\n') AS note""")
        .repartition(5)
    )
    write_csv(df, tmp_path / "notes.csv", ["id", "note"])
    assert (tmp_path / "notes.csv").is_file()
    expected = [(i, f' a,"{i}\n', 300 - i) for i in range(300)]
    assert (
        collect_sorted(read_csv(spark, tmp_path / "notes.csv", keep_order=True))
        == expected
    )


def test_write_csv_files_overwrites_on_rerun_and_preserves_output_on_failure(
    spark, settings, tmp_path
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(100).selectExpr(
        "-id AS row_ord", "id", "array('a.csv', 'b/c', '..')[int(id % 3)] AS name"
    )
    write_csv_files(df, tmp_path / "files", ["id"], "name")
    write_csv_files(
        df.where("name <> 'a.csv'").repartition(4), tmp_path / "files", ["id"], "name"
    )
    with pytest.raises(Exception, match="stopped"):
        failing_df = df.withColumn(
            "id", F.expr("IF(id = 50, raise_error('stopped'), id)")
        )
        write_csv_files(failing_df, tmp_path / "files", ["id"], "name")
    rows_by_file = {
        path.name: list(csv.reader(path.read_text().splitlines()))
        for path in tmp_path.glob("files/[!.]*")
    }
    expected = {"b%2Fc": range(97, 0, -3), "%2E%2E": range(98, 0, -3)}
    assert rows_by_file == {
        name: [["id"], *[[str(i)] for i in ids]] for name, ids in expected.items()
    }
    assert sorted(path.name for path in tmp_path.iterdir()) == ["_replaced", "files"]
    assert len(list(tmp_path.glob("_replaced/*/a.csv"))) == 1


def test_dataset_resolves_default_file_names_and_applies_schema(spark, tmp_path):
    (tmp_path / "train.csv").write_text(
        "timestamp,rating,has_read,book_id,user_id\n2024-03-10 02:30:00.5,0.1,1,2,3\n"
    )
    (row,) = Dataset(spark, tmp_path)["reading_log"].collect()
    assert row.event_time == datetime(2024, 3, 10, 2, 30, 0, 500_000)
    assert (row.user_id, row.book_id, row.has_read, row.rating) == (
        3,
        2,
        1,
        pytest.approx(0.1),
    )


def test_errors_identify_missing_inputs_and_columns(spark, frame, tmp_path):
    (tmp_path / "genres.csv").touch()
    data = Dataset(
        spark,
        tmp_path,
        users=frame("user_id bigint", (1,)),
        test_pairs=tmp_path / "absent.csv",
    )
    for table_name, error_type, message in [
        ("books", MissingInputError, "books.parquet, books.csv"),
        ("test_pairs", MissingInputError, "absent.csv"),
        ("users", SchemaError, "gender, age"),
        ("genres", DataError, "is empty"),
    ]:
        with pytest.raises(error_type, match=message):
            data[table_name]


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = Table(spark, tmp_path)
    failing_df = spark.range(5).select(
        F.when(F.col("id") == 4, F.raise_error("stopped")).otherwise(0).alias("id")
    )
    with pytest.raises(Exception, match="stopped"):
        table.replace(failing_df)
    with pytest.raises(MissingInputError):
        table.read()
    table.replace(spark.range(2))
    for write in (table.replace, table.append):
        with pytest.raises(Exception, match="stopped"):
            write(failing_df)
    assert collect_sorted(table.read()) == [(0,), (1,)]


def test_labelled_appends_are_idempotent_and_empty_appends_preserve_schema(
    spark, frame, tmp_path
):
    table = Table(spark, tmp_path, partition_by=["kind"])
    assert table.append(frame("id bigint, kind string")).columns == ["id", "kind"]
    for label in ("a", "b", "a"):
        assert collect_sorted(
            table.append(frame("id bigint, kind string", (1, label)), once=label)
        ) == [(1, label)]
    assert collect_sorted(table.read()) == [(1, "a"), (1, "b")]


def test_upserts_keep_latest_value_and_use_tiered_compaction(spark, frame, tmp_path):
    table = Table(spark, tmp_path, keys=["key"], fanout=2)
    expected = {}
    segment_counts = []
    for value, key in enumerate([1, None, 1, 2, None, 1, 3]):
        table.upsert(frame("key int, value int", (key, value)))
        expected[key] = value
        assert (
            table.read().count() == len(expected)
            and dict(table.read().collect()) == expected
        )
        segment_counts.append(
            len({Path(file).parent for file in table.read().inputFiles()})
        )
    assert segment_counts == [1, 1, 2, 1, 2, 2, 3]
    assert len(table.superseded()) == 8


def test_table_merges_partial_aggregates_and_prunes_reads_by_period(
    spark, frame, tmp_path
):
    def sum_by_day(df):
        return df.groupBy("day").agg(F.sum("amount").alias("amount"))

    table = Table(
        spark, tmp_path, combine=sum_by_day, period=F.expr("day DIV 10"), fanout=2
    )
    for days in ([1, 1, 15], [1, 25], [], [15, 35], [1]):
        table.upsert(frame("day bigint, amount bigint", *[(day, 1) for day in days]))
    assert collect_sorted(table.read()) == [(1, 4), (15, 2), (25, 1), (35, 1)]
    assert collect_sorted(table.read_near(frame("day bigint", (39,)), margin=1)) == [
        (25, 1),
        (35, 1),
    ]
    assert collect_sorted(table.read_near(frame("day bigint", (99,)))) == []


def test_invalid_files_and_records_are_quarantined_with_reason(spark, frame, tmp_path):
    # The malformed files are synthetic test data.
    csv_texts = [
        "age,user_id,gender\n30,1,2\n18+,2,1\n30,NA,1\n30,4",
        'user_id,gender,age\n1,"2',
        "user_id\n1",
        None,
    ]
    files_df = frame(
        INBOX_SCHEMA,
        *[
            (file_id, "users", datetime(2025, 1, 1), text)
            for file_id, text in enumerate(csv_texts)
        ],
    )
    feed_store = inbox.FeedStore(spark, tmp_path, "users")
    feed_store.add(files_df)
    feed_store.add(files_df)
    assert collect_sorted(feed_store.records().drop("received_at")) == [
        (0, 1, 1, "2", 30)
    ]
    assert collect_sorted(feed_store.quarantine().drop("received_at")) == [
        (0, 2, "invalid_age", "18+,2,1"),
        (0, 3, "missing_user_id", "30,NA,1"),
        (0, 4, "wrong_field_count", "30,4"),
        (1, None, "bad_quoting", csv_texts[1]),
        (2, None, "missing_column", csv_texts[2]),
        (3, None, "empty", None),
    ]


def test_quarantine_matches_audit_rejections(spark, odd_dir):
    audit_pdf = run_reference_sql("audit_inbox_files", odd_dir)
    quarantine_pdf = ingestion.quarantined_records(spark, odd_dir).toPandas()
    files_pdf = quarantine_pdf[quarantine_pdf.record_no.isna()]
    records_pdf = quarantine_pdf[quarantine_pdf.record_no.notna()]
    assert dict(zip(files_pdf.file_id, files_pdf.reason)) == dict(
        audit_pdf[audit_pdf.status != "ok"][["file_id", "status"]].to_numpy()
    )
    rejections_pdf = audit_pdf[audit_pdf.rejected_records > 0]
    assert records_pdf.file_id.value_counts().to_dict() == dict(
        zip(rejections_pdf.file_id, rejections_pdf.rejected_records)
    )


def test_large_files_and_fields_are_parsed_without_truncation(frame):
    long_field = '"' + 'a""\n' * 200_000 + '"'
    csv_text = "user_id,gender,age\n" + '1,"2",30\n' * 100_000 + f"1,{long_field},30\n"
    files_df = frame(
        INBOX_SCHEMA,
        (1, "users", datetime(2025, 1, 1), csv_text),
        (2, "users", datetime(2025, 1, 1), csv_text + '"'),
    )
    assert collect_sorted(inbox.audit_files(files_df)) == [
        (1, "users", "ok", 100_001, 0),
        (2, "users", "bad_quoting", 0, 0),
    ]
