"""Tests for reading and writing CSV exports. The malformed records are synthetic test data."""

from __future__ import annotations

import csv
import gzip
from datetime import timedelta

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from rallylog import schema
from rallylog.files import SharedPath
from rallylog.jobs import JOBS
from rallylog.plans.loading import read_event_csv, read_event_csv_typed, write_event_csv
from rallylog.sources.archive import unpack_archive
from rallylog.sources.exports import parse_long, listed_file_ids, read_exports
from rallylog.sources.inputs import read_log
from tests.support import (
    FAULT,
    START,
    make_arrival,
    assert_same_rows,
    make_df,
    make_log,
    make_point,
    make_serve,
    run_reference_sql,
    write_export,
)

HEADER = ",match_id,message_id,match_element"


def test_reader_handles_quotes_line_endings_and_wrong_column_counts(spark, tmp_path):
    lines = [
        f"{HEADER}\r\n",
        '0,7,1,"{""a"": ""x,\ny\\""}"\r\n',
        "\r\n\n",
        "1, 7 ,,'single'\n",
        '#2,7,3,"",extra\n',
        "3,7\r\n",
        "4,7,5,no line end",
    ]
    (tmp_path / "export 12.csv").write_bytes("".join(lines).encode())
    (tmp_path / "13.csv").write_text(HEADER)
    (tmp_path / "14.csv").write_text("")
    assert set(read_event_csv(spark, tmp_path).collect()) == {
        (12, "0", "7", "1", '{"a": "x,\ny\\"}'),
        (12, "1", " 7 ", None, "'single'"),
        (12, "#2", "7", "3", None),
        (12, "3", "7", None, None),
        (12, "4", "7", "5", "no line end"),
    }
    statuses = (
        read_event_csv_typed(spark, tmp_path).select("row_index", "status").collect()
    )
    assert dict(statuses) == {
        0: "ok",
        1: "bad_message_id",
        None: "wrong_width",
        3: "wrong_width",
        4: "ok",
    }


def test_parse_long_accepts_only_valid_ids(spark):
    expected = {
        "0017": 17,
        " +17 ": 17,
        "0" * 30 + "5": 5,
        "-9223372036854775808": -(2**63),
        "9223372036854775808": None,
        **dict.fromkeys(["17.0", "1e3", "17\t", "17\n", "1 7", "٣", "-", ""]),
    }
    ids_df = make_df(spark, [(text,) for text in expected], "text string")
    assert dict(ids_df.select("text", parse_long("text")).collect()) == expected


@pytest.mark.parametrize("is_mounted", [True, False])
def test_unpack_archive_preserves_file_ids_and_delivery_times(
    spark, tmp_path, monkeypatch, is_mounted
):
    if not is_mounted:
        monkeypatch.setattr(SharedPath, "mount_path", lambda path: None)
    files = [(-3, START + timedelta(microseconds=1)), (2**40, START.replace(year=1960))]
    archive_rows = [(*file, f"{HEADER}\n0,1,2,Zoë") for file in files]
    archive_df = make_df(spark, archive_rows, schema.EXPORT_ARCHIVE_SCHEMA)
    unpack_archive(archive_df, str(tmp_path))
    records_df = read_exports(spark, str(tmp_path)).where("match_element = 'Zoë'")
    assert_same_rows(
        records_df.select("file_id", "delivered_at"), archive_df.drop("csv_text")
    )


@pytest.mark.parametrize(
    "job",
    [
        "serves_table",
        "second_serve_table",
        "flat_events",
        "set_score_repair",
        "running_aces",
        "event_indicators",
        "serve_number",
        "set_score_overwrite",
    ],
)
def test_job_returns_same_rows_for_csv_export_and_table(spark, tmp_path, job):
    events = [
        make_arrival("O'Neil"),
        make_serve(),
        FAULT,
        make_serve(),
        make_point("TeamA", "Ace", reason='a "b",\n'),
    ]
    records = [
        (7, n, {"seqNum": n, **event}) for n, event in enumerate(events, start=1)
    ]
    write_export(tmp_path / "match.csv", records)
    expected_df = JOBS[job](spark, make_log(spark, {7: events}))
    assert_same_rows(JOBS[job](spark, tmp_path / "match.csv"), expected_df)


def test_written_exports_preserve_log_rows_and_order(spark, messy_data, tmp_path):
    records_df = write_event_csv(spark, messy_data, tmp_path, rows_per_file=700)
    log_df = read_log(spark, messy_data).orderBy("row_id").drop("row_id")
    expected = [
        ["" if value is None else str(value) for value in row]
        for row in log_df.collect()
    ]

    files = sorted(tmp_path.glob("exports/*/*.csv.gz"))
    actual = []
    for path in files:
        with gzip.open(path, "rt", newline="", encoding="utf-8") as file:
            header, *lines = csv.reader(file)
        assert ",".join(header) == HEADER
        assert [int(line[0]) for line in lines] == list(range(len(lines)))
        actual += [line[1:] for line in lines]
    assert len(files) == 5
    assert actual == expected

    string_columns = [
        F.nullif(F.col(name).cast("string"), F.lit("")).alias(name)
        for name in log_df.columns
    ]
    assert_same_rows(records_df.select(log_df.columns), log_df.select(string_columns))
    serves_df = JOBS["serves_table"](spark, tmp_path / "exports")
    assert_same_rows(serves_df, run_reference_sql(messy_data, "serves_table"))


def test_written_exports_are_gzipped_unless_compression_is_disabled(spark, tmp_path):
    log_df = make_log(spark, {1: [make_serve(), FAULT, make_point("TeamA")] * 200})
    records_df = write_event_csv(spark, log_df, tmp_path / "usual")
    (compressed_path,) = tmp_path.glob("usual/exports/*/part-*")
    assert (
        compressed_path.stat().st_size
        < sum(len(row.match_element) for row in log_df.collect()) / 4
    )
    assert_same_rows(
        write_event_csv(spark, log_df, tmp_path / "plain", compression="none"),
        records_df,
    )
    (uncompressed_path,) = tmp_path.glob("plain/exports/*/*.csv")
    assert (
        gzip.decompress(compressed_path.read_bytes()) == uncompressed_path.read_bytes()
    )


def test_written_exports_are_never_overwritten(spark, tmp_path):
    log_df = make_log(spark, {1: [FAULT]})
    write_event_csv(spark, log_df, tmp_path)
    with pytest.raises(AnalysisException, match="already exists"):
        write_event_csv(spark, log_df, tmp_path)


@pytest.mark.parametrize(
    "name", ["100% export-7.csv", "a+b%41 export-7.csv", "export-7%.csv"]
)
def test_listing_and_reading_return_same_file_id_for_special_characters(
    spark, tmp_path, name
):
    (tmp_path / name).write_text(",match_id,message_id,match_element\n0,1,1,{}\n")
    for reader in (listed_file_ids, read_exports):
        assert [row.file_id for row in reader(spark, str(tmp_path)).collect()] == [7]
