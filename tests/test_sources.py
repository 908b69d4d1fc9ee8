"""Typed reads of Parquet and CSV sources, and complete-write storage."""

from __future__ import annotations

import pytest

from scoreflow.sources import store
from scoreflow.sources.csv_source import read_csv_table, read_csv_text
from scoreflow.sources.tables import SCHEMAS, MissingColumnError, TableSchema, conform, read_table


def test_typed_read_turns_nan_into_null(spark, sf01):
    train = read_table(spark, sf01, "application_train")
    assert train.columns == SCHEMAS["application_train"].names
    nan_rows = train.where("isnan(AMT_REQ_CREDIT_BUREAU_YEAR)").count()
    assert nan_rows == 0


def test_missing_id_column_fails(spark):
    df = spark.createDataFrame([(1.0,)], "AMT double")
    with pytest.raises(MissingColumnError, match="SK_ID_BUREAU"):
        conform(df, SCHEMAS["bureau_balance"])


def test_dirty_csv(spark, tmp_path):
    # Made-up cells for the test: a missing token, a quoted quote, and a Latin-1 byte.
    path = tmp_path / "t.csv"
    path.write_bytes(b'ID,V,S\n1,NA,"x""y"\n2,3,caf\xe9\n')
    schema = TableSchema("t", ("ID",), (("ID", "bigint"), ("V", "double"), ("S", "string")))
    rows = {r.ID: r for r in read_csv_table(spark, str(path), schema).collect()}
    assert rows[1].V is None and rows[2].V == 3.0
    assert rows[1].S == 'x"y'
    assert rows[2].S == "caf�"
    latin = {r.ID: r for r in read_csv_table(spark, str(path), schema, encoding="ISO-8859-1").collect()}
    assert latin[2].S == "café"
    only = read_csv_text(spark, str(path), columns=["S", "ID"])
    assert only.columns == ["ID", "S"]


def test_runs_become_visible_only_when_complete(spark, tmp_path):
    base = str(tmp_path)
    assert store.latest_run(spark, base, "t") is None
    first = store.write_parquet(spark.range(3), base, "t")
    assert store.latest_run(spark, base, "t") == first
    half = store.new_run_path(base, "t")
    spark.range(2).write.parquet(half)
    (tmp_path / half.split(base)[1].lstrip("/") / "_SUCCESS").unlink()
    assert store.latest_run(spark, base, "t") == first


def test_list_source_files(spark, sf001):
    from scoreflow.sources.listing import list_source_files

    files = {r.file_name: r.size_mb for r in list_source_files(spark, sf001).collect()}
    assert "application_train.parquet" in files and files["application_train.parquet"] > 0
    with pytest.raises(FileNotFoundError):
        list_source_files(spark, sf001, pattern="*.nothing")


def test_results_of_a_first_write_that_died_read_as_empty(spark, tmp_path):
    from scoreflow.streaming import score_stream

    (tmp_path / "results" / "_temporary").mkdir(parents=True)
    for sink in ("results", "never_written"):
        results = score_stream.read_results(spark, str(tmp_path / sink))
        assert results.count() == 0 and set(score_stream.RESULT_COLUMNS) < set(results.columns)


def test_whole_numbers_with_a_fraction_of_zero_and_nan_before_the_cast(spark, tmp_path):
    from scoreflow.sources import csv_source, tables

    (tmp_path / "t.csv").write_text("SK_ID_CURR,TARGET\n7.0,0.5\n8,NaN\n9.5,1\n")
    schema = tables.SCHEMAS["sample_submission"]
    rows = csv_source.read_csv_table(spark, str(tmp_path / "t.csv"), schema).collect()
    assert [tuple(r) for r in rows] == [(7, 0.5), (8, None), (None, 1.0)]
    wrong = spark.createDataFrame([(float("nan"), 0.5), (3.0, 0.5)], "SK_ID_CURR double, TARGET double")
    assert [r.SK_ID_CURR for r in tables.conform(wrong, schema).collect()] == [None, 3]


@pytest.fixture
def small_ranges(spark):
    """Files are cut into ranges of 100 bytes."""
    names = ["spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"]
    for name in names:
        spark.conf.set(name, "100")
    yield
    for name in names:
        spark.conf.unset(name)


@pytest.mark.parametrize("ends", ["\n", "\r\n"])
def test_several_tasks_read_a_file_with_line_breaks_in_quotes(spark, tmp_path, small_ranges, ends):
    import csv
    import random

    from scoreflow.sources.csv_records import _lines, _steady_session

    draw = random.Random(3)
    pieces = ["a", "é", '"', "\n", "\n\n", ",", " ", "x" * 40, "\r\n", "line\n" * 60]
    rows = [[str(i), "".join(draw.choices(pieces, [9, 3, 2, 3, 1, 2, 3, 1, 1, 0.1], k=draw.randint(0, 9))), "end"] for i in range(400)]
    for name, part in (("a", rows[:300]), ("b", rows[300:])):
        with open(tmp_path / f"{name}.csv", "w", newline="", encoding="utf-8") as f:
            csv.writer(f, lineterminator=ends).writerows([["ID", "a text\n, quoted", "Z"], *part])
    paths = [str(tmp_path / f"{n}.csv") for n in "ab"]
    assert _lines(_steady_session(spark), paths, "UTF-8").select("file", "start").distinct().count() > 50
    found = read_csv_text(spark, paths)
    assert found.columns == ["ID", "a text\n, quoted", "Z"]
    assert sorted(map(tuple, found.collect())) == sorted((i, t or None, z) for i, t, z in rows)


def test_files_of_one_table_share_a_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text("A,B\n1,2\n\n3\n")
    (tmp_path / "b.csv").write_text("B,A\n1,2\n")
    (tmp_path / "c.csv").write_text("A,B\n")
    paths = [str(tmp_path / n) for n in ("a.csv", "b.csv", "c.csv")]
    assert sorted(map(tuple, read_csv_text(spark, [paths[0], paths[2]]).collect())) == [("1", "2"), ("3", None)]
    assert read_csv_text(spark, paths[2]).isEmpty()
    with pytest.raises(ValueError, match="b.csv"):
        read_csv_text(spark, paths)
