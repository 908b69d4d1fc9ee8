"""Column types of text tables, inferred from every field.

Types narrow in the order of ``TYPES``; a column takes the first that fits all
its fields, so one text in the last row makes the whole column text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TYPES = ("bigint", "double", "boolean", "string")

NUMBER = r"^\s*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$"
INFINITY = r"(?i)^\s*[+-]?inf(inity)?\s*$"
# Most numbers fall under one of these two, which settle the matter at once.
PLAIN_WHOLE = r"^\s*[+-]?[0-9]{1,18}([.]0*)?\s*$"
PLAIN_FRACTION = r"^\s*[+-]?[0-9]*[.][0-9]*[1-9][0-9]*\s*$"


def _is_whole(number: Column) -> Column:
    """Whether a number's text, exponents included, states a whole number within 64 bits."""
    whole = F.regexp_extract(number, r"^\s*[+-]?0*([0-9]*)", 1)
    fraction = F.regexp_extract(number, r"[.]([0-9]*?)0*([eE]|\s*$)", 1)
    power = F.regexp_extract(number, r"[eE]([+-]?[0-9]+)", 1)
    exponent = F.when(power == "", 0).otherwise(power.try_cast("int"))
    zeros = F.length(whole) - F.length(F.regexp_replace(whole, "0+$", ""))
    decimals = F.when(fraction != "", F.length(fraction)).otherwise(-zeros)
    fits = number.try_cast("decimal(38,0)").between(F.lit("-9223372036854775808").cast("decimal(38,0)"), F.lit("9223372036854775807").cast("decimal(38,0)"))
    is_zero = (whole == "") & (fraction == "")
    return F.coalesce(is_zero | ((exponent >= decimals) & fits), F.lit(False))


def _narrowest(value: Column) -> Column:
    """The first of ``TYPES`` that fits one field."""
    return (
        F.when(value.rlike(PLAIN_WHOLE), "bigint")
        .when(value.rlike(PLAIN_FRACTION), "double")
        .when(value.rlike(NUMBER), F.when(_is_whole(value), "bigint").otherwise("double"))
        .when(value.rlike(INFINITY), "double")
        .when(F.lower(value).isin("true", "false"), "boolean")
        .otherwise("string")
    )


def _numbers(df: DataFrame) -> list[str]:
    return [f"c{i}" for i in range(len(df.columns))]


def infer_types(text: DataFrame) -> list[tuple[str, str, int, int]]:
    """Per column of an all-text table: name, type, fields that are not null, and those that are no number.

    A column of nulls is ``double``. One row per column and type reaches the driver.
    """
    numbered = text.toDF(*_numbers(text))  # a header may hold any text
    fields = numbered.unpivot([], numbered.columns, "column_name", "value").where("value IS NOT NULL")
    counts: dict[str, dict[str, int]] = {c: {} for c in numbered.columns}
    for r in fields.groupBy("column_name", _narrowest(F.col("value")).alias("type")).agg(F.count(F.lit(1)).alias("n")).collect():
        counts[r["column_name"]][r["type"]] = r["n"]
    found = []
    for name, held in zip(text.columns, counts.values()):
        kinds = set(held)
        if kinds == {"bigint"}:
            dtype = "bigint"
        elif kinds <= {"bigint", "double"}:
            dtype = "double"
        else:
            dtype = "boolean" if kinds == {"boolean"} else "string"
        found.append((name, dtype, sum(held.values()), held.get("boolean", 0) + held.get("string", 0)))
    return found


def with_types(text: DataFrame, types: dict[str, str]) -> DataFrame:
    """The all-text table with its columns converted; text columns keep their fields as they are."""

    def typed(number: str, name: str) -> Column:
        value = F.col(number)
        if types[name] == "bigint":
            value = value.try_cast("decimal(38,0)").cast("bigint")
        elif types[name] != "string":
            value = value.try_cast(types[name])
        return value.alias(name)

    return text.toDF(*_numbers(text)).select(*[typed(n, c) for n, c in zip(_numbers(text), text.columns)])
