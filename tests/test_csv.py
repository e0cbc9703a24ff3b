"""Tests for permissive and strict CSV parsing. All malformed lines are synthetic."""

import csv
import io

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cabinreel.plans.insights.gems import hidden_gems
from cabinreel.plans.layers.bronze import load_bronze
from cabinreel.plans.quality.quarantine import (
    LineCountMismatchError,
    reconcile_line_counts,
    load_with_quarantine,
)
from cabinreel.sources.csv_files import read_csv
from cabinreel.sources.warehouse import Warehouse
from tests.support import assert_rows, create_df

IDS = st.none() | st.integers(-(2**63), 2**63 - 1)
TEXTS = st.none() | st.text("ab ,\"'\\#|\té語\U0001f37f", min_size=1, max_size=6)


def write_file(path, *lines, line_break="\n"):
    path.parent.mkdir(exist_ok=True)
    path.write_bytes(line_break.join(["any,header", *lines]).encode())
    return str(path)


def test_read_csv_preserves_movie_text(spark, tmp_path):
    path = write_file(
        tmp_path / "movies.csv",
        '1,"Say ""Hi"", Zoé (2001)",Comedy',
        "x,Bad Id (2000) ,Drama\t",
        "3,Split, The (1999),Western",
        '4,"ends in \\",',
        "#5,not a comment",
    )
    expected = [
        (1, 'Say "Hi", Zoé (2001)', "Comedy"),
        (None, "Bad Id (2000) ", "Drama\t"),
        (3, "Split", " The (1999)"),
        (4, "ends in \\", None),
        (None, "not a comment", None),
    ]
    assert_rows(read_csv(spark, path, "movies"), expected)


def test_malformed_field_becomes_null_without_affecting_other_fields(spark, tmp_path):
    lines = ['"1",2,"3,5",-1', "1,unknown,10,2019-05-06", "", "  ", ",,,", "any,header"]
    path = write_file(tmp_path / "ratings.csv", *lines, line_break="\r\n")
    expected = [(1, 2, None, -1), (1, None, 10.0, None), (None,) * 4, (None,) * 4]
    assert_rows(read_csv(spark, path, "ratings"), expected)


def test_skips_header_of_every_file_in_directory(spark, tmp_path):
    write_file(tmp_path / "a.csv", "1,0000012,")
    write_file(tmp_path / "more" / "b.csv", "1,0000012,")
    write_file(tmp_path / "only_a_header.csv")
    assert_rows(read_csv(spark, str(tmp_path), "links"), [(1, 12, None)] * 2)


def test_first_line_is_always_header_and_only_spaces_count_as_blank(spark, tmp_path):
    (tmp_path / "a.csv").write_text("\n1,2,3\n\t\n  \n\x01\n")
    (tmp_path / "b.csv").write_text("\t\n4,5,6")
    assert_rows(
        read_csv(spark, str(tmp_path), "links"),
        [(1, 2, 3), (4, 5, 6), *[(None,) * 3] * 2],
    )


def test_skips_header_once_when_file_spans_multiple_partitions(spark, tmp_path):
    path = write_file(tmp_path / "links.csv", *(f"{n},{n}," for n in range(500)))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    links = read_csv(session, path, "links")
    assert links.rdd.getNumPartitions() > 3
    assert_rows(links, [(n, n, None) for n in range(500)])


@settings(max_examples=15, deadline=None, database=None)
@given(
    rows=st.lists(st.tuples(IDS, IDS, TEXTS, IDS), min_size=30, max_size=60),
    quoting=st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_round_trips_python_csv_writer_output(spark, tmp_path_factory, rows, quoting):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator="\n").writerows(rows)
    path = write_file(tmp_path_factory.mktemp("csv") / "tags.csv", buffer.getvalue())
    assert_rows(read_csv(spark, path, "tags"), rows)


def test_load_bronze_reports_row_counts_and_is_idempotent(spark, tmp_path):
    export_dir = tmp_path / "export"
    output_dir = str(tmp_path / "output")
    write_file(export_dir / "movies.csv", "1,A,Drama", "2,,Drama")
    write_file(export_dir / "ratings" / "1.csv", "1,1,4.0,5", "1,1,4.0,5", "1,1,n/a,5")
    write_file(export_dir / "tags.csv")
    write_file(export_dir / "links.csv", "1,2,")
    expected = [("movies", 2, 1), ("ratings", 3, 1), ("tags", 0, 0), ("links", 1, 0)]
    for _ in range(2):
        assert_rows(load_bronze(spark, str(export_dir), output_dir), expected)
    assert_rows(Warehouse(spark, output_dir).read("bronze/links"), [(1, 2, None)])


def test_job_runs_directly_on_csv_export(spark, tmp_path):
    write_file(
        tmp_path / "movies.csv", "1,Draft,Drama", "1,Final,Drama", "x,No id,Drama"
    )
    write_file(
        tmp_path / "ratings" / "1.csv", *(f"{user},1,4.5,0" for user in "123455x")
    )
    assert_rows(hidden_gems(spark, str(tmp_path)), [(1, 4.5, 5, "Final")])


def test_quarantine_reports_first_failed_check_and_stores_valid_rows(spark):
    reasons = {
        "header": None,
        " ": None,
        '"1",2,4.5,0': None,
        "x,,9": "field_count",
        "1,2,4.0,5,": "field_count",
        "x,,9,-1": "missing_value",
        "x,2,9,-1": "bad_number",
        "1,2, ,1": "bad_number",
        "1,2,9,-1": "bad_rating",
        "1,2,5,-1": "bad_time",
    }
    rows = [(7, line_no, line) for line_no, line in enumerate(reasons, start=1)]
    warehouse = Warehouse(spark)
    quarantine = load_with_quarantine(
        warehouse, {"ratings": create_df(spark, "ratings_csv", rows)}
    )
    expected = [
        ("ratings", 7, n, reasons[line], line) for _, n, line in rows if reasons[line]
    ]
    assert_rows(quarantine, expected)
    assert_rows(warehouse.read("checked/ratings"), [(1, 2, 4.5, 0)])


def test_reconciliation_raises_on_missing_line(spark):
    source_lines = {"links": create_df(spark, "links_csv", [(1, 2, "1,2,3")])}
    quarantine = create_df(spark, "table_name string", [])
    stored_tables = {"links": create_df(spark, "links", []), "quarantine": quarantine}
    with pytest.raises(LineCountMismatchError, match="'links': 1"):
        reconcile_line_counts(source_lines, stored_tables)
