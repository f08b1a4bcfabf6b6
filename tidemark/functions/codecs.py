"""Topic record codecs: record ids, JSON tick messages, UTF-8 keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions import as_col

# Record ids put the topic partition above bit 48 and the offset below it.
PARTITION_SHIFT = 48

_PLAIN_TEXT = r'"[ !#-\[\]-~]{0,1000}"'
# Up to 15 digits on each side of the point, so the value is the same however it is parsed.
_PLAIN_FIELDS = {"symbol": _PLAIN_TEXT, "price": r"(?:0|[1-9][0-9]{0,14})(?:\.[0-9]{1,15})?", "source": _PLAIN_TEXT,
                 "event_time": _PLAIN_TEXT, "ingest_ts": r"(?:0|[1-9][0-9]{0,14})"}
PLAIN_MESSAGE = r"^\{ ?" + " ?, ?".join(f'"{name}" ?: ?{value}' for name, value in _PLAIN_FIELDS.items()) + r" ?\}\z"


def record_id(partition: Column | str = "partition", offset: Column | str = "offset") -> Column:
    """Stable 64-bit tick id: ``partition * 2^48 + offset``.

    Distinct positions give distinct ids and a redelivered record gets the id
    it had the first time, which makes every sink keyed by it replay-safe.
    """
    return F.shiftleft(as_col(partition).cast("long"), PARTITION_SHIFT) + as_col(offset)


def bytes_text(col: Column | str) -> Column:
    """Binary decoded as UTF-8 text; null stays null."""
    return as_col(col).cast("string")


def only_json_value(text: Column, value_type: str) -> Column:
    """Parse text that must be exactly one JSON value; read it with :func:`json_value`.

    Spark's JSON reader stops after the first value. The text is therefore put into an object,
    followed by a second one that holds the text's hash: anything after the value then breaks
    the parse or leaves the second object without the right hash. The text stays with the result.
    """
    mark = F.xxhash64(text)
    wrapped = F.concat(F.lit('[{"value":'), text, F.lit('},{"end":'), mark.cast("string"), F.lit("}]"))
    parsed = F.from_json(wrapped, f"array<struct<value {value_type}, end bigint>>",
                         {"mode": "PERMISSIVE", "allowNonNumericNumbers": "true", "allowSingleQuotes": "false"})
    return F.struct(parsed.alias("parsed"), mark.alias("mark"), text.alias("text"))


def json_value(column: Column | str) -> Column:
    """The value that :func:`only_json_value` parsed, or null if the text was not exactly one."""
    parsed = as_col(column).parsed
    return F.when((F.size(parsed) == 2) & (F.get(parsed, F.lit(1)).end == as_col(column).mark), F.get(parsed, F.lit(0)).value)


def plain_message_parts(text: Column) -> Column:
    """A tick message cut at its quotes if it is written the way feeds write it, else null.

    Such a message has its five fields in the usual order, short texts of ASCII characters
    without escapes and numbers without sign or exponent. It needs no JSON parser, which takes
    several times as long. Symbol, source and event time are parts 3, 9 and 13; parts 6 and
    16 hold price and ingest time, see :func:`plain_number`.
    """
    return F.split(F.when(text.rlike(PLAIN_MESSAGE), text), '"')


def plain_number(part: Column, number_type: str) -> Column:
    """The number in a part of a plain message, which also holds the marks around it."""
    return F.btrim(part, F.lit(" :,}")).try_cast(number_type)


def _is_number(kind: Column) -> Column:
    return kind.isin("BIGINT", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")


def json_string(value: Column, numbers: bool = False) -> Column:
    """A variant's text if it is a JSON string (or, with ``numbers``, a JSON number), else null."""
    kind = F.schema_of_variant(value)
    wanted = (kind == "STRING") | _is_number(kind) if numbers else kind == "STRING"
    return F.when(wanted, value.cast("string"))


def json_number_text(value: Column, text: Column, field: str) -> Column:
    """A number as it is written in field ``field`` of the JSON object ``text``, null if ``value`` is none.

    Spark's JSON functions keep only the number itself (7.10 becomes 7.1), so its text is looked
    up: the last number given to a field of that name which has the same value.
    """
    number = value.cast("double")
    written = F.regexp_extract_all(text, F.lit(rf'(?<!\\)"{field}"\s*:\s*(-?[0-9][0-9.eE+-]*)'), F.lit(1))
    same = F.filter(written, lambda t: t.try_cast("double") == number)
    return F.when(_is_number(F.schema_of_variant(value)), F.coalesce(F.get(same, F.size(same) - 1), value.cast("string")))


def json_double(value: Column) -> Column:
    """A variant's value if it is a JSON number, NaN included, else null."""
    return F.when(_is_number(F.schema_of_variant(value)), value.cast("double"))


def json_long(value: Column) -> Column:
    """A variant's value if it is a JSON integer within 64 bits, else null."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.cast("bigint"))


def encode_message(symbol: Column | str = "symbol", price: Column | str = "price",
                   source: Column | str = "source", event_time: Column | str = "event_time",
                   ingest_ts: Column | str = "ingest_ts") -> Column:
    """A tick message as UTF-8 JSON bytes; decoding it gives the same values back.

    Spark writes NaN and infinite numbers in quotes, which would read as text; they are
    unquoted here. Quotes inside a symbol are escaped, so only the price field can match.
    """
    body = F.struct(as_col(symbol).alias("symbol"), as_col(price).alias("price"),
                    as_col(source).alias("source"), as_col(event_time).alias("event_time"),
                    as_col(ingest_ts).alias("ingest_ts"))
    text = F.regexp_replace(F.to_json(body), r'"price":"(NaN|-?Infinity)"', r'"price":$1')
    return F.encode(text, "UTF-8")


def symbol_key(symbol: Column | str = "symbol") -> Column:
    """Record key: the symbol's UTF-8 bytes, null when the symbol is empty or null."""
    return F.encode(F.nullif(as_col(symbol), F.lit("")), "UTF-8")
