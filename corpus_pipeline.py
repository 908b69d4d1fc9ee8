"""From raw documents to a training mix: filter, deduplicate, decontaminate, mask, mix.

Each stage takes the documents that the one before it kept and returns the
columns of ``documents``; the last one returns the texts of the mix, block by
block. ``run`` stores every stage's result in the shared folder, so a lost
executor never reaches back further than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreflow.llm import decontamination, mixing, pii, simhash_dedup, toxicity
from scoreflow.llm.tables import read, stored

TOXIC_FROM = 0.7


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the classifier, fitted on the folder's labels, holds for toxic."""
    scored = toxicity.score_texts(docs, toxicity.fit_on_folder(spark, docs, sf_dir), score_col="_toxicity")
    return scored.where(F.col("_toxicity") < TOXIC_FROM).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of every group of near-duplicates: that of the smallest id, or any if none has an id."""
    numbered = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")
    found = simhash_dedup.near_duplicates(numbered, id_col="_row", shingle_words=3, max_bits=3)
    groups = found.select(F.col("doc_id").alias("_row"), "component_id").join(numbered.select("_row", "doc_id"), "_row")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))
    kept = groups.groupBy("component_id").agg(first["_row"].alias("_row")).select("_row")
    dropped = stored(numbered.select("_row").join(kept, "_row", "left_anti"), "dropped")
    return numbered.join(dropped, "_row", "left_anti").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which test items fill a twentieth or more.

    The text alone decides, so its hash is the key: ids may be missing or repeat.
    """
    keyed = docs.withColumn("_text", F.xxhash64("text"))
    found = decontamination.find_test_passages(keyed, read(spark, sf_dir, "benchmark"), id_col="_text")
    contaminated = decontamination.contamination(found).where("contaminated")
    dropped = stored(contaminated.select(F.col("doc_id").alias("_text")).distinct(), "dropped")
    return keyed.join(dropped, "_text", "left_anti").select(*docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by the names of its kinds."""
    masked = pii.mask_personal_data(docs)
    return masked.withColumn("n_chars", F.length("text").cast("bigint")) if "n_chars" in docs.columns else masked


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The blocks of the mix: which text of which document stands where in each shard."""
    return mixing.mixed_texts(mixing.mixed_blocks(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", mask_personal_data),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
