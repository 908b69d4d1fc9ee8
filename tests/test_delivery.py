"""Deliveries of CSV files, with declared and with inferred types."""

from __future__ import annotations

import math
from threading import Barrier

import pytest

from scoreflow.plans import delivery as D


def test_types_come_from_every_field(spark, tmp_path):
    columns = {
        "whole": ["3", "3.0", " -4E0 ", "0.0e-9", "120e-1", "9223372036854775807", "NA"],
        "wide": ["9223372036854775808", "1", "1", "1", "1", "1", "1"],
        "real": ["1", ".5", "1.5e0", "-Infinity", "12e-1", "1e400", ""],
        "flag": ["true", "FALSE", "True", "null", "", "true", "true"],
        "mixed": ["true", "1", "1", "1", "1", "1", "1"],
        "day": ["3.0", "007", "1", "1", "1", "1", "2020-01-01"],
        "gaps": ["", "NaN", "n/a", "None", "", "", ""],
        "`odd. name": ["1", "1d", "1", "0x1", "1", "1", "1"],
    }
    lines = [",".join(columns), *[",".join(row) for row in zip(*columns.values())]]
    (tmp_path / "t-01.csv").write_text("\n".join(lines[:4]) + "\n")
    (tmp_path / "t-02.csv").write_text("\n".join([lines[0], *lines[4:]]))
    run, found = D.store_undeclared(spark, str(tmp_path))
    assert [tuple(r) for r in found.orderBy("position").collect()] == [
        ("t.csv", "whole", 1, "bigint", 6, 0),
        ("t.csv", "wide", 2, "double", 7, 0),
        ("t.csv", "real", 3, "double", 6, 0),
        ("t.csv", "flag", 4, "boolean", 5, 5),
        ("t.csv", "mixed", 5, "string", 7, 1),
        ("t.csv", "day", 6, "string", 7, 1),
        ("t.csv", "gaps", 7, "double", 0, 0),
        ("t.csv", "`odd. name", 8, "string", 7, 2),
    ]
    stored = spark.read.parquet(f"{run}/t.parquet")
    assert [t for _, t in stored.dtypes] == ["bigint", "double", "double", "boolean", "string", "string", "double", "string"]
    rows = stored.collect()
    assert sorted(r.whole for r in rows if r.whole is not None) == [-4, 0, 3, 3, 12, 2**63 - 1]
    assert {r.day for r in rows} == {"3.0", "007", "1", "2020-01-01"}
    assert sorted(r.real for r in rows if r.real is not None) == [-math.inf, 0.5, 1, 1.2, 1.5, math.inf]


def test_a_table_may_come_in_several_files(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        D.import_csv_files(spark, str(tmp_path))
    (tmp_path / "sample_submission-1.csv").write_text("SK_ID_CURR,TARGET\n1,0.5\n")
    (tmp_path / "sample_submission-2.csv").write_text("SK_ID_CURR,TARGET\n2,0.5\n3,NA\n")
    found = {r.column_name: r for r in D.import_csv_files(spark, str(tmp_path)).collect()}
    assert found["SK_ID_CURR"].rows == 3 and found["SK_ID_CURR"].maximum == 3 and found["TARGET"].missing_cells == 1
    assert found["TARGET"].file_name == "sample_submission.csv"
    (tmp_path / "unheard_of.csv").write_text("A\n1\n")
    with pytest.raises(ValueError, match="unheard_of"):
        D.store_delivery(spark, str(tmp_path))


@pytest.mark.parametrize("take_in, reader", [(D.store_delivery, "read_csv_table"), (D.store_undeclared, "read_csv_text")])
def test_tables_are_taken_in_side_by_side(spark, tmp_path, monkeypatch, take_in, reader):
    for name in ("application_test", "application_train"):
        (tmp_path / f"{name}.csv").write_text("a\n1\n")
    both, rows = Barrier(2), spark.range(3).select("id")

    def wait_for_the_other(*_):
        both.wait(timeout=60)
        return rows

    monkeypatch.setattr(D, reader, wait_for_the_other)
    monkeypatch.setattr(D, "infer_types", lambda text: [("id", "bigint", 3, 0)])
    monkeypatch.setattr(D, "with_types", lambda text, types: text)
    run, _ = take_in(spark, str(tmp_path))
    assert [spark.read.parquet(D.table_path(run, f"application_{name}")).count() for name in ("test", "train")] == [3, 3]
