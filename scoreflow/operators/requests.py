"""Parsing free-form JSON scoring records into model inputs.

A payload is parsed once into ``map<string,string>``: JSON numbers keep
their text, strings their content, JSON null becomes null. Keys match
model inputs exactly, case included. A value is usable when its text, with
surrounding white space removed, is a plain decimal number; it is missing
when it is null or the string NaN (any case); anything else is invalid.
All of it stays in JVM-side SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RECORD_KEY = ("request_id", "record_no")
# A plain decimal number: optional sign, digits with an optional point, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def _literal(name: str) -> str:
    return "'" + name.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _trimmed(raw: str) -> str:
    return f"regexp_replace({raw}, '^\\\\s+|\\\\s+$', '')"


def status_sql(raw: str) -> str:
    """SQL for the status of a raw text value: ok, missing or invalid."""
    return (
        f"CASE WHEN {raw} IS NULL OR lower({raw}) = 'nan' THEN 'missing' "
        f"WHEN {_trimmed(raw)} RLIKE '{DECIMAL_PATTERN}' THEN 'ok' ELSE 'invalid' END"
    )


def value_sql(raw: str) -> str:
    """SQL for the numeric value of a raw text value, null unless usable."""
    return (
        f"CASE WHEN {raw} IS NOT NULL AND lower({raw}) <> 'nan' AND {_trimmed(raw)} RLIKE '{DECIMAL_PATTERN}' "
        f"THEN CAST({_trimmed(raw)} AS DOUBLE) END"
    )


def invalid_sql(raw: str) -> str:
    return (
        f"({raw} IS NOT NULL AND lower({raw}) <> 'nan' AND NOT ({_trimmed(raw)} RLIKE '{DECIMAL_PATTERN}'))"
    )


def distinct_records(requests: DataFrame) -> DataFrame:
    """One row per (request_id, record_no) with the payload parsed to a string map.

    Rows equal in the record key are delivery repeats of the same record.
    """
    return requests.dropDuplicates(list(RECORD_KEY)).withColumn(
        "fields", F.from_json("payload", "map<string,string>")
    )


def record_fields(records: DataFrame) -> DataFrame:
    """One row per (record, payload key) with the raw text value."""
    return records.select(*RECORD_KEY, F.explode("fields").alias("payload_key", "raw"))


def feature_values(records: DataFrame, features: DataFrame) -> DataFrame:
    """Typed value and status for every payload key that is exactly a model input.

    ``features`` has one row per model input (column ``feature``); it is as
    small as the model's input list, so it is broadcast.
    """
    fields = record_fields(records)
    return fields.join(
        F.broadcast(features.select("feature")), fields.payload_key == F.col("feature"), "inner"
    ).select(
        *RECORD_KEY,
        "feature",
        F.expr(value_sql("raw")).alias("value"),
        F.expr(status_sql("raw")).alias("status"),
    )


def unknown_keys(records: DataFrame, features: DataFrame) -> DataFrame:
    """Payload keys that are no model input, with records holding them and a case match."""
    fields = record_fields(records)
    known = F.broadcast(features.select(F.col("feature").alias("payload_key")))
    unknown = fields.join(known, "payload_key", "left_anti")
    per_key = unknown.groupBy("payload_key").agg(F.count(F.lit(1)).alias("records"))
    lowered = F.broadcast(
        features.groupBy(F.lower("feature").alias("_lower")).agg(F.min("feature").alias("case_variant_of"))
    )
    return per_key.join(lowered, F.lower("payload_key") == F.col("_lower"), "left").select(
        "payload_key", "records", "case_variant_of"
    )


def input_frame(records: DataFrame, features: list[str], keep: tuple[str, ...] = ()) -> DataFrame:
    """Record key, kept columns, one double column per model input, and ``error``.

    Each payload value is parsed once (``transform_values``); inputs are then
    plain map lookups. ``error`` names the first input, in model order,
    whose value is invalid, or says ``payload`` if that is no JSON object.
    """
    parsed = records.withColumn(
        "_parsed",
        F.expr(
            "transform_values(fields, (k, v) -> named_struct("
            f"'value', {value_sql('v')}, 'invalid', {invalid_sql('v')}))"
        ),
    )
    exprs = [f"`{c}`" for c in (*RECORD_KEY, *keep)]
    exprs += [f"_parsed[{_literal(f)}].value AS `{f}`" for f in features]
    if features:
        names = ", ".join(_literal(f) for f in features)
        invalid = f"try_element_at(filter(array({names}), f -> coalesce(_parsed[f].invalid, false)), 1)"
    else:
        invalid = "CAST(NULL AS STRING)"
    exprs.append(f"CASE WHEN payload IS NOT NULL AND fields IS NULL THEN 'payload' ELSE {invalid} END AS error")
    return parsed.selectExpr(*exprs)
