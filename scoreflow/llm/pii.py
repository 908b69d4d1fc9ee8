"""Find and mask personal data with patterns, checksums and context words.

Patterns propose spans, validators (Luhn for cards, mod 97 for bank accounts,
ranges for addresses, digit counts for phones) confirm them, and words near a
span raise its score. Some proposals only count with such a word beside them.
All of it is built-in column functions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreflow.llm.tables import read


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _mod97(found: Column) -> Column:
    """An account number's remainder: four characters moved to the end, letters as 10 to 35."""
    plain = F.regexp_replace(found, " ", "")
    moved = F.split(F.concat(F.substring(plain, 5, 40), F.substring(plain, 1, 4)), "")

    def step(rest: Column, char: Column) -> Column:
        value = F.when(char >= "A", F.ascii(char) - 55).otherwise(F.ascii(char) - 48)
        return F.when(char == "", rest).otherwise((rest * F.when(value > 9, 100).otherwise(10) + value) % 97)

    return F.aggregate(moved, F.lit(0), step)


@dataclass(frozen=True)
class Kind:
    """``base`` kinds count wherever they are confirmed, others from ``THRESHOLD`` on."""

    name: str
    pattern: str
    confirms: Callable[[Column], Column]
    score: float
    context: str
    base: bool = True


THRESHOLD = 0.7
_NEAR = 40
_NEARBY = 0.3
_GROUP = 256
_BYTE = "0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
# A run that failed at its first character fails at every later one, so the
# look-behinds skip those starts; \G lets a match begin where the last ended.
KINDS = (
    Kind("email", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         lambda m: F.lit(True), 0.9, "mail|contact|write|kontakt|correo|courriel"),
    Kind("ip", r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
         lambda m: m.rlike(rf"^{_BYTE}(\.{_BYTE}){{3}}$"), 0.7, "server|host|address|login"),
    Kind("card", r"[0-9](?:[ -]?[0-9])++",
         lambda m: F.length(_digits(m)).between(12, 19) & F.call_function("luhn_check", _digits(m)), 0.8, "card|visa|credit|karte|carte|tarjeta"),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]",
         lambda m: F.length(_digits(m)).between(9, 15), 0.7, "phone|call|tel|mobile|fax"),
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}(?![A-Za-z0-9])",
         lambda m: _mod97(m) == 1, 0.9, "iban|account|konto|cuenta|compte", base=False),
    Kind("local_phone", r"(?<![0-9+][ .-]?)\(?(?<![0-9])[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])",
         lambda m: F.lit(True), 0.4, "phone|call|tel|mobile|fax", base=False),
)


def _parts(text: Column, kind: Kind) -> tuple[Column, Column]:
    """The matches of a pattern and the text around them: one piece more than matches."""
    return F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)), F.split(text, kind.pattern, -1)


def _scored(k: Column, kind: Kind) -> Column:
    """The score of match ``k`` of ``found``, null if it isn't confirmed; other matches count as text around it."""
    match, text = F.get("found", k), lambda part, at: F.coalesce(F.get(part, at), F.lit(""))
    # A match has two characters at least, so that many pieces are sure to hold all that is near.
    reach = _NEAR // 2
    before = F.array_join(F.transform(F.sequence(k - reach, k), lambda j: F.concat(text("found", j - 1), text("pieces", j))), "")
    after = F.array_join(F.transform(F.sequence(k + 1, k + 1 + reach), lambda j: F.concat(text("pieces", j), text("found", j))), "")
    near = F.lower(F.concat_ws(" ", F.right(before, F.lit(_NEAR)), F.left(after, F.lit(_NEAR))))
    return F.when(kind.confirms(match), F.least(F.lit(1.0), kind.score + F.when(near.rlike(kind.context), _NEARBY).otherwise(0.0)))


_SPANS = "array<struct<start:int,kind_order:int,end:int,kind:string,score:double>>"


def _spans(kind: Kind, order: int) -> Column:
    """The confirmed spans of ``kind``, from its matches ``found`` and the ``pieces`` of text around them."""
    found, pieces = F.col("found"), F.col("pieces")

    def step(state: Column, k: Column) -> Column:
        before, match = F.get(pieces, k), F.get(found, k)
        start = state["at"] + F.length(before)
        end = start + F.length(match)
        span = F.struct(
            start.alias("start"),
            F.lit(order).alias("kind_order"),
            end.alias("end"),
            F.lit(kind.name).alias("kind"),
            _scored(k, kind).alias("score"),
        )
        return F.struct(end.alias("at"), F.array_append(state["spans"], span).alias("spans"))

    # An array is copied whenever it grows, so matches are gathered in groups and only the groups in one long list.
    count, none = F.size(found), F.array().cast(_SPANS)
    groups = F.when(count > 0, F.sequence(F.lit(0), count - 1, F.lit(_GROUP))).otherwise(F.array().cast("array<int>"))

    def group(state: Column, first: Column) -> Column:
        turns = F.sequence(first, F.least(first + _GROUP, count) - 1)
        inner = F.aggregate(turns, F.struct(state["at"].alias("at"), none.alias("spans")), step)
        kept = F.filter(inner["spans"], lambda s: s["score"] >= (0.0 if kind.base else THRESHOLD))
        return F.struct(inner["at"].alias("at"), F.array_append(state["groups"], kept).alias("groups"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_SPANS}>").alias("groups"))
    return F.flatten(F.aggregate(groups, start, group)["groups"])


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, spans) for every row: ``start`` and ``end`` (code points, end exclusive), ``kind`` and ``score``.

    Spans are sorted by start, then by kind in the order of ``KINDS``. Spans of
    one kind never overlap, spans of different kinds may. Null and empty texts
    have none; repeated rows are judged alike; other columns are ignored.
    """
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    for order, kind in enumerate(KINDS):
        found, pieces = _parts(F.col("text"), kind)
        rows = rows.withColumn("found", found).withColumn("pieces", F.when(F.size("found") > 0, pieces))
        rows = rows.withColumn(kind.name, _spans(kind, order)).drop("found", "pieces")
    return rows.select("id", F.array_sort(F.concat(*[F.col(k.name) for k in KINDS])).alias("spans"))


def _masked(kind: Kind) -> Column:
    """The text put together again from ``pieces`` and ``found``, with a tag for every confirmed match."""

    def after(piece: Column, k: Column) -> Column:
        match = F.get("found", k)
        confirmed = _scored(k, kind) >= (0.0 if kind.base else THRESHOLD)
        return F.concat(piece, F.when(match.isNull(), "").when(confirmed, f"<{kind.name.upper()}>").otherwise(match))

    return F.array_join(F.transform("pieces", after), "")


def mask_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the personal data in ``text_col`` replaced by its kind in angle brackets, kind after kind.

    Null stays null and all other columns stay as they are, whatever their names.
    """
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col(text_col).alias("text"))
    for kind in KINDS:
        found, pieces = _parts(F.col("text"), kind)
        rows = rows.withColumn("found", found).withColumn("pieces", F.when(F.size("found") > 0, pieces))
        rows = rows.withColumn("text", F.when(F.size("found") > 0, _masked(kind)).otherwise(F.col("text"))).drop("found", "pieces")
    return rows.select(*[F.col("text").alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns])


def personal_data_report(found: DataFrame) -> DataFrame:
    """Counts and a digest of the base kinds' spans, and all spans as text, per row of ``found``."""
    base = [k.name for k in KINDS if k.base]
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda name: F.size(F.filter("spans", lambda s: s["kind"] == name)).cast("bigint").alias(f"n_{name}")
    return found.select(
        F.col("id").alias("doc_id"),
        *[count(name) for name in base],
        F.sha2(listed(F.filter("spans", lambda s: s["kind"].isin(base))), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in all ``documents``: counts by kind and where each span lies."""
    return personal_data_report(find_personal_data(read(spark, folder, "documents")))
