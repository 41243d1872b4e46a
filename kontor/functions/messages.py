"""Column expressions that decode topic messages and type their fields.

A message value is UTF-8 JSON written by one of two producers: one writes
numbers bare and a missing value as a bare ``NaN`` token (not valid JSON, but
accepted by Spark's JSON reader), the other writes every value as a string.
Decoding keeps every field as text, exactly as it was sent; typing turns the
text into ids, money, and booking dates, with anything unreadable as null.

Everything here is a built-in Spark expression, so decoding stays inside
whole-stage code generation and works unchanged on batch and streaming frames.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kontor.functions.dates import short_date
from kontor.schemas import MESSAGE_FIELDS, MONEY

# Spark's JSON reader takes these bare tokens for numbers; only NaN is part of the topic's format.
_INFINITE = "Infinity|INF"
_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
# An object or array without others inside, in a text whose strings don't have brackets.
_INNERMOST = r"\{[^{}\[\]]*+\}|\[[^{}\[\]]*+\]"


def value_text(value: Column | str = "value") -> Column:
    """The message bytes read as UTF-8 text."""
    col = F.col(value) if isinstance(value, str) else value
    return col.cast("string")


def _payload(text: Column, fields: Iterable[str]) -> Column:
    """The text parsed as the elements of an array: one element for one JSON object, else none, several or null."""
    schema = T.ArrayType(T.StructType([T.StructField(f, T.StringType()) for f in fields]))
    return F.from_json(F.concat(F.lit("["), text, F.lit("]")), schema, {
        "mode": "PERMISSIVE", "allowNonNumericNumbers": "true", "allowSingleQuotes": "false"})


def is_json_object(text: Column, parsed: Column) -> Column:
    """True when the text is one complete JSON object (bare NaN allowed)."""
    # Few texts have such a word at all; in these, it counts only outside of strings.
    has_word = text.contains("Infinity") | text.contains("INF")
    infinite = F.when(has_word, F.regexp_replace(text, f"(?s){_STRING}", "").rlike(_INFINITE)).otherwise(False)
    return (F.size(parsed) == 1) & text.rlike(r"^\s*\{") & ~infinite


def _top_level(text: Column) -> Column:
    """The object's text with what is nested in it blanked, three levels deep."""
    flat = F.regexp_replace(text, r"^\s*\{", "")
    for _ in range(3):
        flat = F.regexp_replace(flat, _INNERMOST, "0")
    return F.when(text.rlike(r"^\s*\{[^{\[]*[{\[]"), flat).otherwise(text)


def _searched(text: Column) -> Column:
    """Where to look for the fields of an object first: on its top level."""
    # Most texts have no bracket after the first and are all top level.
    has_nested = text.contains("[") | (F.locate("{", text, 2) > 0)
    return F.when(has_nested, _top_level(text)).otherwise(text)


def _field_text(text: Column, searched: Column, got: Column, name: str, is_money: bool = False) -> Column:
    # Spark re-renders fractional numbers through a double ('41403269.0'
    # becomes '4.1403269E7'); recover such a token as written from the text.
    # Whole numbers come back digit for digit and need no lookup.
    def written_in(source: Column, otherwise: Column) -> Column:
        written = F.regexp_extract(source, '"' + name + r'"\s*:\s*(-?[0-9][0-9.eE+-]*)', 1)
        return F.when(written.try_cast("double") == got.try_cast("double"), written).otherwise(otherwise)

    # Brackets in strings can hide the field from the search on the top level, so the whole text is searched too.
    found = written_in(searched, written_in(text, got))
    field = F.when(got == '"NaN"', F.lit(None).cast("string"))  # a bare NaN token comes back as these five characters
    if is_money:
        # A double holds such a number to far less than a cent, however it was written.
        field = field.when(got.rlike(r"^-?[0-9]{1,12}\.[0-9]{1,2}\z"), got)
    return field.when(got.rlike(r"^-?[0-9]+[.eE]"), found).otherwise(got)


def decode_fields(frame: DataFrame, text: str, fields: Iterable[str] = MESSAGE_FIELDS,
                  keep: Iterable[str] = (), money_fields: Iterable[str] = (),
                  whole_fields: Iterable[str] = ()) -> DataFrame:
    """Parse the JSON text column ``text`` into the given text fields plus ``is_object``.

    Field names match exactly. A JSON string gives its content unchanged, a
    JSON number gives its text as written (``700.0`` stays ``700.0``), and a
    null, a missing key or a bare ``NaN`` gives null. When the text is not one
    complete JSON object, every field is null and ``is_object`` is false.
    Only the requested fields are extracted, which keeps parsing cheap for
    jobs that need a few of them. The parse runs once per row. The text of
    ``money_fields`` may be written otherwise (``700.10`` as ``700.1``) as long
    as it is the same to the cent; that saves looking for them in the text.
    """
    fields, keep, money_fields = tuple(fields), tuple(keep), frozenset(money_fields)
    parsed = frame.select(*keep, F.col(text), _payload(F.col(text), fields).alias("_j"))
    # Filters on decoded fields (including the not-null filters Spark infers
    # for joins) would otherwise be pushed below this projection with the
    # parse inlined into them, parsing each message once per filter. A
    # one-row generator keeps them above: a filter cannot move below the
    # generator that produces the column it reads.
    parsed = parsed.select(*keep, text, F.explode(F.array(F.col("_j"))).alias("_j"))
    checked = parsed.select(
        *keep, text, "_j", F.coalesce(is_json_object(F.col(text), F.col("_j")), F.lit(False)).alias("is_object"),
        _searched(F.col(text)).alias("_searched"),
    )
    got = F.get("_j", F.lit(0))
    cols = [
        F.when(F.col("is_object"), got[name] if name in whole_fields else _field_text(
            F.col(text), F.col("_searched"), got[name], name, name in money_fields)).alias(name)
        for name in fields
    ]
    return checked.select(*keep, text, *cols, "is_object")


def decode_messages(messages: DataFrame, keep: Iterable[str] = ("partition", "offset", "timestamp")) -> DataFrame:
    """Lift the ten payload fields of each message to text columns.

    One row per message, repeats included. ``keep`` lists envelope columns to
    carry along.
    """
    keep = tuple(keep)
    staged = messages.select(*keep, value_text("value").alias("raw_value"))
    return decode_fields(staged, "raw_value", MESSAGE_FIELDS, keep).select(*keep, *MESSAGE_FIELDS)


def whole_number(text: Column) -> Column:
    """Text of a whole number (optional sign, digits only) within 64 bits, else null."""
    return F.when(text.rlike(r"^[+-]?[0-9]+\z"), text.try_cast("bigint"))


def money(text: Column) -> Column:
    """Decimal text rounded half up to cents, else null."""
    return text.try_cast(MONEY)


# Typed columns and the payload field each one is read from.
TYPED_SOURCES: dict[str, str] = {
    "trans_id": "trans_id",
    "account_id": "account_id",
    "transaction_date": "date",
    "transaction_month": "date",
    "transaction_year": "date",
    "type": "type",
    "operation": "operation",
    "amount": "amount",
    "balance": "balance",
    "k_symbol": "k_symbol",
    "bank": "bank",
    "account": "account",
}
TYPED_COLUMNS: tuple[str, ...] = tuple(TYPED_SOURCES)
MONEY_COLUMNS = ("amount", "balance")
WHOLE_FIELDS = ("trans_id", "account_id", "date")


def typed_column(name: str, base_year: int = 2000) -> Column:
    """One typed column from the decoded text fields."""
    if name in ("trans_id", "account_id"):
        return whole_number(F.col(name)).alias(name)
    if name in MONEY_COLUMNS:
        return money(F.col(name)).alias(name)
    booking = short_date(F.col("date"), base_year)
    if name == "transaction_date":
        return booking.alias(name)
    if name == "transaction_month":
        return F.month(booking).alias(name)
    if name == "transaction_year":
        return F.year(booking).alias(name)
    return F.col(name).alias(name)


def typed_messages(
    messages: DataFrame,
    keep: Iterable[str] = ("partition", "offset", "timestamp"),
    base_year: int = 2000,
    with_raw: bool = False,
    with_validity: bool = False,
    columns: Iterable[str] | None = None,
) -> DataFrame:
    """Decode and type every message: one row per message.

    ``columns`` limits the typed columns (and so the JSON fields parsed) to
    those a job needs. ``with_raw`` adds ``raw_value`` (the message text) and
    ``with_validity`` adds ``is_object``, which is false for text that is not
    one JSON object.
    """
    keep = tuple(keep)
    columns = tuple(columns) if columns is not None else TYPED_COLUMNS
    fields = tuple(dict.fromkeys(TYPED_SOURCES[c] for c in columns))
    staged = messages.select(*keep, value_text("value").alias("raw_value"))
    decoded = decode_fields(staged, "raw_value", fields, keep, MONEY_COLUMNS, WHOLE_FIELDS)
    cols = [*keep, *[typed_column(c, base_year) for c in columns]]
    if with_raw:
        cols.append("raw_value")
    if with_validity:
        cols.append("is_object")
    return decoded.select(*cols)
