"""Declared schemas of the raw tables and typed reads of them.

Raw tables arrive as Parquet, one per name, below one folder. A typed read
selects the declared columns in declared order, casts each to its declared
type (integer-valued columns may arrive as bigint or double), keeps any
undeclared columns after them unchanged, and turns NaN in floating columns
into null, the one missing-value marker every later job relies on. A table
that lacks a declared column fails the read, and the message names the id
column when that is what is missing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_SQL_TYPES = {
    "bigint": "BIGINT",
    "int": "INT",
    "double": "DOUBLE",
    "string": "STRING",
    "timestamp": "TIMESTAMP",
}

_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "double": T.DoubleType(),
    "string": T.StringType(),
    "timestamp": T.TimestampType(),
}


@dataclass(frozen=True)
class TableSchema:
    name: str
    id_columns: tuple[str, ...]
    columns: tuple[tuple[str, str], ...]

    @property
    def names(self) -> list[str]:
        return [c for c, _ in self.columns]

    def struct(self) -> T.StructType:
        return T.StructType([T.StructField(c, _TYPES[t], True) for c, t in self.columns])


def _cols(spec: str) -> tuple[tuple[str, str], ...]:
    out = []
    for item in spec.split(","):
        name, typ = item.split()
        out.append((name, typ))
    return tuple(out)


# Column names and types of the applicant application tables, in file order.
_APPLICATION = (
    "SK_ID_CURR bigint, TARGET int, NAME_CONTRACT_TYPE string, CODE_GENDER string, "
    "FLAG_OWN_CAR string, FLAG_OWN_REALTY string, CNT_CHILDREN bigint, AMT_INCOME_TOTAL double, "
    "AMT_CREDIT double, AMT_ANNUITY double, AMT_GOODS_PRICE double, NAME_TYPE_SUITE string, "
    "NAME_INCOME_TYPE string, NAME_EDUCATION_TYPE string, NAME_FAMILY_STATUS string, "
    "NAME_HOUSING_TYPE string, REGION_POPULATION_RELATIVE double, DAYS_BIRTH bigint, "
    "DAYS_EMPLOYED bigint, DAYS_REGISTRATION double, DAYS_ID_PUBLISH bigint, OWN_CAR_AGE double, "
    "FLAG_MOBIL bigint, FLAG_EMAIL bigint, OCCUPATION_TYPE string, CNT_FAM_MEMBERS double, "
    "REGION_RATING_CLIENT bigint, WEEKDAY_APPR_PROCESS_START string, HOUR_APPR_PROCESS_START bigint, "
    "ORGANIZATION_TYPE string, EXT_SOURCE_1 double, EXT_SOURCE_2 double, EXT_SOURCE_3 double, "
    "APARTMENTS_AVG double, YEARS_BUILD_AVG double, TOTALAREA_MODE double, EMERGENCYSTATE_MODE string, "
    "OBS_30_CNT_SOCIAL_CIRCLE double, DEF_30_CNT_SOCIAL_CIRCLE double, DAYS_LAST_PHONE_CHANGE double, "
    "AMT_REQ_CREDIT_BUREAU_YEAR double"
)

SCHEMAS: dict[str, TableSchema] = {
    s.name: s
    for s in [
        TableSchema("application_train", ("SK_ID_CURR",), _cols(_APPLICATION)),
        TableSchema(
            "application_test",
            ("SK_ID_CURR",),
            tuple(c for c in _cols(_APPLICATION) if c[0] != "TARGET"),
        ),
        TableSchema("sample_submission", ("SK_ID_CURR",), _cols("SK_ID_CURR bigint, TARGET double")),
        TableSchema(
            "bureau",
            ("SK_ID_CURR", "SK_ID_BUREAU"),
            _cols(
                "SK_ID_CURR bigint, SK_ID_BUREAU bigint, CREDIT_ACTIVE string, CREDIT_CURRENCY string, "
                "DAYS_CREDIT bigint, CREDIT_DAY_OVERDUE bigint, DAYS_CREDIT_ENDDATE double, "
                "DAYS_ENDDATE_FACT double, AMT_CREDIT_MAX_OVERDUE double, CNT_CREDIT_PROLONG bigint, "
                "AMT_CREDIT_SUM double, AMT_CREDIT_SUM_DEBT double, AMT_CREDIT_SUM_LIMIT double, "
                "AMT_CREDIT_SUM_OVERDUE double, CREDIT_TYPE string, DAYS_CREDIT_UPDATE bigint, "
                "AMT_ANNUITY double"
            ),
        ),
        TableSchema(
            "bureau_balance",
            ("SK_ID_BUREAU",),
            _cols("SK_ID_BUREAU bigint, MONTHS_BALANCE bigint, STATUS string"),
        ),
        TableSchema(
            "previous_application",
            ("SK_ID_PREV", "SK_ID_CURR"),
            _cols(
                "SK_ID_PREV bigint, SK_ID_CURR bigint, NAME_CONTRACT_TYPE string, AMT_ANNUITY double, "
                "AMT_APPLICATION double, AMT_CREDIT double, AMT_DOWN_PAYMENT double, "
                "AMT_GOODS_PRICE double, WEEKDAY_APPR_PROCESS_START string, "
                "HOUR_APPR_PROCESS_START bigint, FLAG_LAST_APPL_PER_CONTRACT string, "
                "NFLAG_LAST_APPL_IN_DAY bigint, RATE_DOWN_PAYMENT double, RATE_INTEREST_PRIMARY double, "
                "RATE_INTEREST_PRIVILEGED double, NAME_CASH_LOAN_PURPOSE string, "
                "NAME_CONTRACT_STATUS string, DAYS_DECISION bigint, NAME_PAYMENT_TYPE string, "
                "CODE_REJECT_REASON string, NAME_CLIENT_TYPE string, NAME_GOODS_CATEGORY string, "
                "NAME_PORTFOLIO string, CHANNEL_TYPE string, SELLERPLACE_AREA bigint, "
                "NAME_SELLER_INDUSTRY string, CNT_PAYMENT double, NAME_YIELD_GROUP string, "
                "DAYS_FIRST_DRAWING double, DAYS_FIRST_DUE double, DAYS_LAST_DUE_1ST_VERSION double, "
                "DAYS_LAST_DUE double, DAYS_TERMINATION double, NFLAG_INSURED_ON_APPROVAL double"
            ),
        ),
        TableSchema(
            "pos_cash_balance",
            ("SK_ID_PREV", "SK_ID_CURR"),
            _cols(
                "SK_ID_PREV bigint, SK_ID_CURR bigint, MONTHS_BALANCE bigint, CNT_INSTALMENT double, "
                "CNT_INSTALMENT_FUTURE double, NAME_CONTRACT_STATUS string, SK_DPD bigint, "
                "SK_DPD_DEF bigint"
            ),
        ),
        TableSchema(
            "installments_payments",
            ("SK_ID_PREV", "SK_ID_CURR"),
            _cols(
                "SK_ID_PREV bigint, SK_ID_CURR bigint, NUM_INSTALMENT_VERSION double, "
                "NUM_INSTALMENT_NUMBER bigint, DAYS_INSTALMENT double, DAYS_ENTRY_PAYMENT double, "
                "AMT_INSTALMENT double, AMT_PAYMENT double"
            ),
        ),
        TableSchema(
            "credit_card_balance",
            ("SK_ID_PREV", "SK_ID_CURR"),
            _cols(
                "SK_ID_PREV bigint, SK_ID_CURR bigint, MONTHS_BALANCE bigint, AMT_BALANCE double, "
                "AMT_CREDIT_LIMIT_ACTUAL bigint, AMT_DRAWINGS_ATM_CURRENT double, "
                "AMT_DRAWINGS_CURRENT double, AMT_DRAWINGS_OTHER_CURRENT double, "
                "AMT_DRAWINGS_POS_CURRENT double, AMT_INST_MIN_REGULARITY double, "
                "AMT_PAYMENT_CURRENT double, AMT_PAYMENT_TOTAL_CURRENT double, "
                "AMT_RECEIVABLE_PRINCIPAL double, AMT_RECIVABLE double, AMT_TOTAL_RECEIVABLE double, "
                "CNT_DRAWINGS_ATM_CURRENT double, CNT_DRAWINGS_CURRENT bigint, "
                "CNT_DRAWINGS_OTHER_CURRENT double, CNT_DRAWINGS_POS_CURRENT double, "
                "CNT_INSTALMENT_MATURE_CUM double, NAME_CONTRACT_STATUS string, SK_DPD bigint, "
                "SK_DPD_DEF bigint"
            ),
        ),
        TableSchema(
            "scoring_requests",
            ("request_id",),
            _cols("request_id bigint, record_no int, sent_at timestamp, payload string"),
        ),
    ]
}

RAW_TABLES: tuple[str, ...] = tuple(SCHEMAS)
HISTORY_TABLES: tuple[str, ...] = (
    "bureau",
    "bureau_balance",
    "previous_application",
    "pos_cash_balance",
    "installments_payments",
    "credit_card_balance",
)


class MissingColumnError(ValueError):
    """A raw table lacks a column its schema declares."""


def table_path(raw_dir: str, name: str) -> str:
    return f"{raw_dir.rstrip('/')}/{name}.parquet"


def nan_to_null(col: Column) -> Column:
    """NaN becomes null; every other value, infinities included, is kept."""
    return F.nanvl(col, F.lit(None).cast("double"))


def is_missing(col: Column, dtype: T.DataType) -> Column:
    """Null, or NaN for floating columns."""
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def read_stored(spark: SparkSession, raw_dir: str, name: str) -> DataFrame:
    """A raw table exactly as stored, with no casts or NaN handling."""
    return spark.read.parquet(table_path(raw_dir, name))


def conform(df: DataFrame, schema: TableSchema, nan_as_null: bool = True) -> DataFrame:
    """Cast ``df`` to ``schema``; extra columns follow the declared ones unchanged."""
    present = set(df.columns)
    for col in schema.id_columns:
        if col not in present:
            raise MissingColumnError(f"table {schema.name} has no id column {col}")
    missing = [c for c in schema.names if c not in present]
    if missing:
        raise MissingColumnError(f"table {schema.name} lacks declared columns {missing}")
    declared = set(schema.names)
    exprs = []
    for name, typ in schema.columns:
        stored = df.schema[name].dataType.simpleString()
        given = f"nanvl(`{name}`, NULL)" if nan_as_null and stored in ("double", "float") else f"`{name}`"
        cast = f"CAST({given} AS {_SQL_TYPES[typ]})"
        if nan_as_null and typ == "double":
            cast = f"nanvl({cast}, CAST(NULL AS DOUBLE))"
        exprs.append(f"{cast} AS `{name}`")
    exprs += [f"`{c}`" for c in df.columns if c not in declared]
    return df.selectExpr(*exprs)


def read_table(spark: SparkSession, raw_dir: str, name: str, nan_as_null: bool = True) -> DataFrame:
    """Typed read of raw table ``name`` below ``raw_dir``."""
    return conform(read_stored(spark, raw_dir, name), SCHEMAS[name], nan_as_null)
