"""Header CSV sources read with declared types.

Raw tables delivered as CSV are read with every column as text, so that no
type is guessed from a sample; the usual missing-value tokens become null,
and each declared column is then converted with ``try_cast`` (a value that
does not convert becomes null instead of failing the read). Bad bytes are
replaced under UTF-8; other encodings that extend ASCII (for example
ISO-8859-1) are an option. Quoted fields use the doubled-quote escape and may
hold line breaks; many tasks read a file all the same (``csv_records``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scoreflow.sources.csv_records import read_records
from scoreflow.sources.tables import TableSchema, conform

# Cell texts read as missing values, as common CSV writers emit them.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def header(spark: SparkSession, path: str, encoding: str = "UTF-8") -> list[str]:
    """The column names of a CSV file."""
    options = {"header": "true", "escape": '"', "multiLine": "true", "lineSep": "\n", "encoding": encoding}
    return [c.removesuffix("\r") for c in spark.read.options(**options).csv(path).columns]


def read_csv_text(
    spark: SparkSession, path: str | list[str], encoding: str = "UTF-8", columns: list[str] | None = None
) -> DataFrame:
    """Every column as text, missing tokens as null, optionally only ``columns`` in file order.

    Several files are read as one table; they must have the same header.
    Empty lines are skipped; fields that a short record lacks are null.
    """
    paths = [path] if isinstance(path, str) else path
    names = header(spark, paths[0], encoding)
    others = [p for p in paths[1:] if header(spark, p, encoding) != names]
    if others:
        raise ValueError(f"{others} have another header than {paths[0]}")
    record = F.when(F.endswith("text", F.lit("\r")), F.expr("left(text, length(text) - 1)")).otherwise(F.col("text"))
    # Numbered names, since a header may hold any text.
    schema = ", ".join(f"c{i} string" for i in range(len(names)))
    fields = F.from_csv(record, schema, {"escape": '"', "multiLine": "true", "lineSep": "\n"})
    rows = read_records(spark, paths, encoding).where(F.length(record) > 0).select(fields.alias("row"))
    kept = [(F.col(f"row.c{i}"), c) for i, c in enumerate(names) if columns is None or c in set(columns)]
    return rows.select(*[F.when(~v.isin(*NULL_TOKENS), v).alias(c) for v, c in kept])


def read_csv_table(
    spark: SparkSession, path: str | list[str], schema: TableSchema, encoding: str = "UTF-8"
) -> DataFrame:
    """A header CSV converted to the declared schema (NaN and bad values as null)."""
    text = read_csv_text(spark, path, encoding)
    present = set(text.columns)
    typed = []
    for f in schema.struct().fields:
        if f.name not in present:
            continue  # ``conform`` reports the missing column
        if isinstance(f.dataType, T.StringType):
            typed.append(F.col(f.name))
        else:
            value = f"try_cast(`{f.name}` AS {f.dataType.simpleString()})"
            if isinstance(f.dataType, T.IntegralType):  # written as 3.0 where the column had gaps
                value = f"try_cast(regexp_replace(`{f.name}`, '[.]0*$', '') AS {f.dataType.simpleString()})"
            typed.append(F.expr(value).alias(f.name))
    extras = [F.col(c) for c in text.columns if c not in set(schema.names)]
    return conform(text.select(*typed, *extras), schema)
