"""Landing of chart files and jobs that store output. All file contents are made up for the tests, damaged lines included."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from chartloom.operators import ingest, responses
from chartloom.sources.chart_csv import CHART_CSV_HEADER, parse_chart_files, read_chart_csv_folder
from chartloom.sources.tables import read_table
from chartloom.streaming.ingest import read_ingested, store_files
from tests.conftest import data_dir

HEADER = "\ufeff" + ",".join(CHART_CSV_HEADER)
GOOD = '1,"lyre:track:a","Ann, Bo","Say ""Hi""","Label",1,-1,1,"500"'
BAD = {
    "bad_quotes": ['2,"u","A","T" x,"L",1,-1,1,"5"', '2,"u","A","T,"L",1,-1,1,5', '2,u,A,T"s,L,1,-1,1,5'],
    "field_count": ["2,u,A,T,L,1,-1,1", "2,u,A,T,L,1,-1,1,5,6"],
    "missing_value": ['2,u,A,"",L,1,-1,1,5', "2,u,A,T,L,,-1,1,5", ",u,A,T,L,1,-1,1,5"],
    "bad_number": ["2,u,A,T,L,1,-1,1,5.0", "x,u,A,T,L,1,-1,1,5", "2,u,A,T,L,1,-1,99999999999,5", ",".join(CHART_CSV_HEADER)],
}


def file(spark, name, lines, folder="inbox"):
    return spark.createDataFrame([(folder, name, "\r\n".join([HEADER, *lines, ""]))], "folder string, file_name string, content string")


def test_lines_are_parsed_exactly_or_quarantined(spark):
    bad = [(line, reason) for reason, lines in BAD.items() for line in lines]
    rows, quarantine = parse_chart_files(file(spark, "x-weekly-2026-01-01.csv", [GOOD, *[b for b, _ in bad], "3,,,T,L,1,-1,1,"]))
    got = sorted((tuple(r)[3:] for r in rows.collect()), key=lambda r: r[0])
    assert got == [(1, "lyre:track:a", "Ann, Bo", 'Say "Hi"', "Label", 1, -1, 1, 500), (3, None, None, "T", "L", 1, -1, 1, None)]
    assert {(r["line_no"], r["line"], r["reason"]) for r in quarantine.collect()} == {(i, *b) for i, b in enumerate(bad, 3)}


def test_very_long_values_are_parsed(spark):
    title = 'so ""very"" long ' * 20_000
    rows, _ = parse_chart_files(file(spark, "x-weekly-2026-01-01.csv", [f'1,u,A,"{title}",L,1,-1,1,5']))
    assert rows.first()["track_name"] == title.replace('""', '"')


def test_line_counts_name_every_complete_file(spark):
    files = file(spark, "a.csv", [GOOD, BAD["field_count"][0]]).unionByName(file(spark, "b.csv", [], "archive")).unionByName(
        file(spark, "c.csv.crdownload", [GOOD]))
    malformed, counts = ingest.line_faults(files.union(files))
    assert [tuple(r) for r in malformed.collect()] == [("inbox", "a.csv", 3, "field_count", BAD["field_count"][0])]
    assert {tuple(r) for r in counts.collect()} == {("inbox", "a.csv", 1, 1), ("archive", "b.csv", 0, 0)}


def test_ingesting_a_file_again_replaces_only_its_rows(spark, tmp_path):
    out, bad = str(tmp_path), BAD["field_count"][0]
    store_files(file(spark, "x-weekly-2026-01-01.csv", [GOOD, bad]), out)
    store_files(file(spark, "y-weekly-2026-01-01.csv", [GOOD]), out)
    store_files(file(spark, "x-weekly-2026-01-01.csv", [GOOD.replace("500", "7"), bad]), out)
    assert {(r["source_file"][0], r["streams"]) for r in read_ingested(spark, out).collect()} == {("x", 7), ("y", 500)}
    assert read_ingested(spark, out).count() == 2 and spark.read.parquet(out + "/quarantine").count() == 1
    assert [p.name for p in (tmp_path / "charts" / "chart_date=2026-01-01").iterdir() if p.is_dir()] == []


def test_folder_reader_skips_headers(spark, tmp_path):
    (tmp_path / "x-weekly-2026-01-01.csv").write_text("\r\n".join([HEADER, GOOD, "1,2", ""]), encoding="utf-8", newline="")
    rows, bad = read_chart_csv_folder(spark, str(tmp_path))
    assert rows.count() == 1 and [r["reason"] for r in bad.collect()] == ["field_count"]


def test_union_fills_missing_columns(spark):
    out = ingest.union_batches(None, spark.sql("select 1 a"), spark.sql("select 2 a, 'x' b"))
    assert {tuple(r) for r in out.collect()} == {(1, None), (2, "x")}


def test_strict_outcomes_fail_on_an_error(spark):
    calls = read_table(spark, data_dir("sf0.01"), "api_responses")
    failed = responses.request_outcomes(calls).where("outcome = 'error'").first()
    one = calls.where((F.col("endpoint") == failed["endpoint"]) & (F.col("request_key") == failed["request_key"]))
    with pytest.raises(Exception, match="failed call"):
        responses.request_outcomes(one, strict=True).collect()
