"""The pipeline's stages and a whole run, on made-up texts."""

from __future__ import annotations

import pytest

import corpus_pipeline as P
from tests.llm.conftest import prose

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Clean, abusive, copied, contaminated and empty documents; ids are missing or repeat."""
    path = str(tmp_path_factory.mktemp("corpus"))
    item = prose(900, 20)
    texts = [(k, prose(k, 60)) for k in range(60)]
    texts += [(k, f"{prose(k, 30)} you nasty worthless idiot {prose(k + 500, 8)}") for k in range(100, 130)]
    texts += [(None, item), (7, item + " " + prose(901, 5)), (3, prose(3, 60)), (200, None), (201, ""), (202, "mail me at a.b@example.org " + prose(902, 40))]
    rows = [(i, t, "en", f"s{k % 3}", len(t or "")) for k, (i, t) in enumerate(texts)]
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{path}/documents.parquet")
    labels = [(k, 1, int(k >= 100)) for k in [*range(60), *range(100, 130)]]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([("t1", item)], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def texts_of(df):
    return sorted((r.text for r in df.select("text").collect()), key=lambda t: t or "")


def test_only_toxic_documents_go(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = P.drop_toxic(spark, docs, folder)
    assert kept.dtypes == docs.dtypes
    assert texts_of(kept) == texts_of(docs.where("text IS NULL OR text NOT LIKE '%idiot%'"))


def test_contamination_goes_by_text_not_by_id(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = P.drop_contaminated(spark, docs, folder)
    assert kept.dtypes == docs.dtypes
    assert docs.count() - kept.count() == 2 and kept.where("doc_id = 7").count() == 1


def test_personal_data_is_masked_in_place(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    masked = P.mask_personal_data(spark, docs, folder)
    assert masked.columns == docs.columns and masked.count() == docs.count()
    (row,) = masked.where("doc_id = 202").collect()
    assert "example.org" not in row.text and row.n_chars == len(row.text)


def test_a_whole_run(spark, folder, tmp_path):
    mixed = P.run(spark, folder)
    ids = {r.doc_id for r in mixed.select("doc_id").distinct().collect()}
    assert ids and ids <= {*range(60), 202}
    assert mixed.where("text LIKE '%idiot%' OR text LIKE '%example.org%'").isEmpty()
    for table in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{folder}/{table}.parquet").where("false").write.parquet(f"{tmp_path}/{table}.parquet")
    assert P.run(spark, str(tmp_path)).isEmpty()
