"""Decoding keyed JSON click bodies.

A click body is a JSON object ``{"userId": ..., "action": ..., "timestamp":
...}``. The sender's local event time comes either as an array ``[year,
month, day, hour, minute, second, nanos]`` with trailing fields left out
(missing fields are 0) or as ISO local date-time text. Unknown fields are
ignored and missing or null fields give nulls; ``{}`` is a valid click.
Null bodies, non-objects, truncated JSON and timestamps of any other form
are not clicks.

The body is parsed once with the timestamp typed as an integer array; only
bodies where that fails are parsed again with the timestamp as text, to tell
ISO text from a broken record.

Parsing costs far more than a look at the text. Whoever only needs to know
whether a body is a click uses ``with_click_ok``, which parses no body of the
form in which clicks are sent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamtally.functions.once import with_columns_once

_CORRUPT = "_corrupt"

# Parser options matching a default JVM JSON mapper: no single quotes and no
# NaN or Infinity tokens.
JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}

_ARRAY_BODY = T.StructType(
    [
        T.StructField("userId", T.StringType()),
        T.StructField("action", T.StringType()),
        T.StructField("timestamp", T.ArrayType(T.LongType())),
        T.StructField(_CORRUPT, T.StringType()),
    ]
)

_TEXT_BODY = T.StructType(
    [
        T.StructField("userId", T.StringType()),
        T.StructField("action", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField(_CORRUPT, T.StringType()),
    ]
)

# ISO local date-time: date, 'T', hours and minutes, optional seconds with an
# optional fraction of one to nine digits.
ISO_LOCAL_DATE_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?$"


#: A body in the form that click senders write, with a date that exists. 29 February is left to the parser.
_NAME = r'"[ !#-\[\]-~]{0,999}"'
_ARRAY_DATE = (
    r"(?:(?:1[0-2]|[1-9]),(?:1[0-9]|2[0-8]|[1-9])"
    r"|(?:1[0-2]|[13-9]),(?:29|30)"
    r"|(?:1[02]|[13578]),31)"
)
_ARRAY_TIME = r"(?:1?[0-9]|2[0-3]),[1-5]?[0-9](?:,[1-5]?[0-9](?:,(?:0|[1-9][0-9]{0,8}))?)?"
_TEXT_DATE = (
    r"(?:(?:1[0-2]|0[1-9])-(?:0[1-9]|1[0-9]|2[0-8])"
    r"|(?:1[0-2]|0[13-9])-(?:29|30)"
    r"|(?:1[02]|0[13578])-31)"
)
_TEXT_TIME = r"(?:[01][0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9](?:\.[0-9]{1,9})?)?"
SENT_CLICK = (
    rf'^\{{"userId":{_NAME},"action":{_NAME},"timestamp":'
    rf'(?:\[[1-9][0-9]{{3}},{_ARRAY_DATE},{_ARRAY_TIME}\]|"[1-9][0-9]{{3}}-{_TEXT_DATE}T{_TEXT_TIME}")\}}\z'
)


def _array_time(parts: Column) -> Column:
    """Local date-time of an array timestamp, or null when it is not a valid one."""

    def part(i: int) -> Column:
        return F.coalesce(F.get(parts, i), F.lit(0))

    nanos = part(6)
    seconds = (part(5) * F.lit(1_000_000) + F.floor(nanos / F.lit(1000))) / F.lit(1_000_000)
    in_range = (
        (F.size(parts) <= 7)
        & ~F.exists(parts, lambda x: x.isNull())
        & part(0).between(1, 9999)
        & part(3).between(0, 23)
        & part(4).between(0, 59)
        & part(5).between(0, 59)
        & nanos.between(0, 999_999_999)
    )
    made = F.try_make_timestamp_ntz(
        part(0).try_cast("int"),
        part(1).try_cast("int"),
        part(2).try_cast("int"),
        part(3).try_cast("int"),
        part(4).try_cast("int"),
        seconds.try_cast("decimal(16,6)"),
    )
    return F.when(in_range, made)


def is_one_value(body: Column) -> Column:
    """True when the text is a single JSON value and nothing else; the object parser ignores what follows the first.

    The body's checksum goes behind it as a second array element. It is found
    there only if the body neither closes the array nor adds to it.

    An object that ends at its text's first closing brace needs no such look:
    nothing follows it, and whether it is well formed shows when it is parsed.
    """
    flat = body.startswith("{") & (F.concat(F.substring_index(body, "}", 1), F.lit("}")) == body)
    checksum = F.crc32(body).cast("string")
    pair = F.concat(F.lit("["), body, F.lit(","), checksum, F.lit("]"))
    return F.coalesce(flat | (F.get_json_object(pair, "$[1]") == checksum), F.lit(False))


def parse_once(df: DataFrame, parsed: Column, name: str) -> DataFrame:
    """Add ``parsed`` as column ``name``, evaluated once per row."""
    return with_columns_once(df, {name: parsed})


def with_click_fields(df: DataFrame, value: str = "value", parse: Column | None = None) -> DataFrame:
    """Add ``click_ok``, ``click_user``, ``click_action`` and ``click_time`` to each row.

    ``click_ok`` says whether the body is a valid click; ``click_time`` is
    the event time as timestamp_ntz (microseconds, nanoseconds truncated).
    A body for which ``parse`` is given and false counts as null.
    """
    body = F.col(value)
    array_body = F.when(is_one_value(body), F.from_json(body, _ARRAY_BODY, JSON_OPTIONS))
    first = parse_once(df, array_body if parse is None else F.when(parse, array_body), "_j1")
    j1 = F.col("_j1")
    retry = j1.isNotNull() & j1[_CORRUPT].isNotNull()
    both = parse_once(first, F.when(retry, F.from_json(body, _TEXT_BODY, JSON_OPTIONS)), "_j2")
    j2 = F.col("_j2")

    first_ok = j1.isNotNull() & j1[_CORRUPT].isNull()
    array_ts = j1["timestamp"]
    array_time = _array_time(array_ts)
    array_valid = first_ok & (array_ts.isNull() | array_time.isNotNull())
    second_ok = j2.isNotNull() & j2[_CORRUPT].isNull()
    text_ts = j2["timestamp"]
    text_time = F.when(text_ts.rlike(ISO_LOCAL_DATE_TIME), text_ts.try_cast("timestamp_ntz"))
    text_valid = second_ok & text_time.isNotNull()

    return both.select(
        *[c for c in df.columns],
        F.coalesce(array_valid | text_valid, F.lit(False)).alias("click_ok"),
        F.when(array_valid, j1["userId"]).when(text_valid, j2["userId"]).alias("click_user"),
        F.when(array_valid, j1["action"]).when(text_valid, j2["action"]).alias("click_action"),
        F.when(array_valid, array_time).when(text_valid, text_time).alias("click_time"),
    )


def with_click_ok(df: DataFrame, value: str = "value") -> DataFrame:
    """Add ``click_ok`` alone, as ``with_click_fields`` gives it; a body that reads like any click sent is not parsed."""
    told = with_columns_once(df, {"_sent": F.coalesce(F.col(value).rlike(SENT_CLICK), F.lit(False))})
    parsed = with_click_fields(told, value, parse=~F.col("_sent"))
    return parsed.select(*df.columns, (F.col("_sent") | F.col("click_ok")).alias("click_ok"))
