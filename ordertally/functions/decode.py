"""Strict decoding of order messages into typed order columns.

A message is usable when it is one JSON object whose ``quantity`` and
``unit_price`` are JSON integers, whose ``item_id``, ``category`` and
``event_time`` are strings, and whose ``event_time`` starts with a real
calendar date and an hour 00-23. Everything runs as built-in expressions:
the text is parsed once into a VARIANT, whose value types tell a JSON
integer from a quoted number or a fraction, which a typed ``from_json``
cannot do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertally.schema import ORDER_COLUMNS, ORDER_FIELDS

_V = "_order_variant"


def _json_type(path: str) -> Column:
    """Type name of one field of the parsed message, or null when absent."""
    return F.schema_of_variant(F.variant_get(F.col(_V), path, "variant"))


def _typed(path: str, json_type: str, spark_type: str) -> Column:
    return F.when(_json_type(path) == json_type, F.variant_get(F.col(_V), path, spark_type))


def event_day(event_time: Column) -> Column:
    """Characters 1-10 of the event time as a date; null unless they spell a real date."""
    head = F.substring(event_time, 1, 10)
    return F.when(
        head.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
        F.try_to_date(head, "yyyy-MM-dd"),
    )


def event_hour(event_time: Column) -> Column:
    """Characters 12-13 of the event time as an hour 0-23, ignoring any UTC offset."""
    two = F.substring(event_time, 12, 2)
    return F.when(two.rlike("^([01][0-9]|2[0-3])$"), two.cast("int"))


def order_amount(quantity: Column, unit_price: Column) -> Column:
    """Quantity times unit price, as an exact integer; null when that doesn't fit a long."""
    return F.try_multiply(quantity, unit_price)


def parse_objects(df: DataFrame, text: str, keep: list[str] | tuple[str, ...]) -> DataFrame:
    """Parse column ``text`` once: ``keep``, the variant and ``_is_object``, true for one JSON object with nothing around it.

    The object is the first element of the variant, which is an array.
    """
    t = F.col(text)
    # The variant parser stops after the first value. So the text is parsed as
    # the first element of an array whose second is the text's own hash; any
    # trailing text would take the hash from its place.
    mark = F.xxhash64(t).cast("string")
    wrapped = F.concat(F.lit("["), t, F.lit(',"'), mark, F.lit('"]'))
    # The parse runs inside a one-row generator. Filters on the decoded
    # fields (such as "reason is null") cannot be pushed below a generator,
    # so every text is parsed exactly once instead of once per reference.
    parsed = df.select(
        *keep,
        F.inline(
            F.array(
                F.struct(
                    F.try_parse_json(wrapped).alias(_V),
                    mark.alias("_mark"),
                    t.rlike(r"^[ \t\r\n]*\{").alias("_object"),
                )
            )
        ),
    )
    is_object = F.coalesce(F.col("_object") & (F.try_variant_get(F.col(_V), "$[1]", "string") == F.col("_mark")), F.lit(False))
    return parsed.select(*keep, _V, is_object.alias("_is_object"))


def top_level_fields(df: DataFrame, text: str, keep: list[str] | tuple[str, ...]) -> DataFrame:
    """One row for every top-level field of the texts that are JSON objects: ``keep``, ``field`` and its JSON ``type``.

    ``first`` is true in one row of each object; an object without fields gives that row only, with a null field.
    """
    objects = parse_objects(df, text, keep).where("_is_object")
    found = objects.lateralJoin(df.sparkSession.tvf.variant_explode_outer(F.variant_get(F.col(_V), "$[0]", "variant").outer()))
    kind = F.schema_of_variant("value")
    # The parser drops trailing zeros of fractions, and integers that fit one are longs. So a whole decimal
    # within a long was written with a fraction; one beyond it is taken for an integer.
    beyond_long = F.try_variant_get("value", "$", "bigint").isNull()
    json_type = (
        F.when(kind == "STRING", "string")
        .when((kind == "BIGINT") | (kind.rlike(r"^DECIMAL\([0-9]+,0\)$") & beyond_long), "integer")
        .when(kind.startswith("DECIMAL") | (kind == "DOUBLE"), "fraction")
        .when(kind == "BOOLEAN", "boolean")
        .when(kind == "VOID", "null")
        .when(kind.startswith("OBJECT"), "object")
        .when(kind.startswith("ARRAY"), "array")
    )
    return found.select(*keep, F.col("key").alias("field"), json_type.alias("type"), (F.coalesce("pos", F.lit(0)) == 0).alias("first"))


def _other_fields() -> Column:
    """The fields of a parsed message that orders have no column for, as one JSON object; null if there are none."""
    fields = F.map_filter(F.try_variant_get(F.col(_V), "$[0]", "map<string,variant>"), lambda name, _: ~name.isin(*ORDER_FIELDS))
    return F.when(F.size(fields) > 0, F.to_json(fields))


def decode_text(df: DataFrame, text: str, keep: list[str] | tuple[str, ...], others: bool = False) -> DataFrame:
    """Decode the JSON order in column ``text`` of ``df``.

    Returns ``keep`` columns, the order columns and ``reason``: null for a
    usable message, else the first failing check among json, quantity,
    unit_price, item_id, category and event_time. Unknown fields are ignored, or
    with ``others`` kept as JSON text in a column ``other`` before ``reason``;
    strings are JSON-unescaped and otherwise verbatim.
    """
    other = ["other"] if others else []
    # One more generator, as in parse_objects: without it, a filter on the reason
    # would look up every field again, once for each of its uses.
    found = F.struct(
        "_is_object",
        F.try_variant_get(F.col(_V), "$[0].order_id", "string").alias("order_id"),
        F.try_variant_get(F.col(_V), "$[0].user_id", "string").alias("user_id"),
        _typed("$[0].item_id", "STRING", "string").alias("item_id"),
        _typed("$[0].category", "STRING", "string").alias("category"),
        _typed("$[0].quantity", "BIGINT", "bigint").alias("quantity"),
        _typed("$[0].unit_price", "BIGINT", "bigint").alias("unit_price"),
        _typed("$[0].event_time", "STRING", "string").alias("event_time"),
        *[_other_fields().alias(c) for c in other],
    )
    fields = parse_objects(df, text, keep).select(*keep, F.inline(F.array(found)))
    with_time = fields.select(
        "*",
        event_day(F.col("event_time")).alias("day"),
        event_hour(F.col("event_time")).alias("hour"),
    )
    reason = (
        F.when(~F.col("_is_object"), "json")
        .when(F.col("quantity").isNull(), "quantity")
        .when(F.col("unit_price").isNull(), "unit_price")
        .when(order_amount(F.col("quantity"), F.col("unit_price")).isNull(), "quantity")
        .when(F.col("item_id").isNull(), "item_id")
        .when(F.col("category").isNull(), "category")
        .when(F.col("day").isNull() | F.col("hour").isNull(), "event_time")
    )
    return with_time.select(
        *keep,
        *[F.col(c) for c in ORDER_COLUMNS if c != "amount"],
        order_amount(F.col("quantity"), F.col("unit_price")).alias("amount"),
        *other,
        reason.alias("reason"),
    )


def decode_messages(messages: DataFrame, keep=("partition", "offset"), others: bool = False) -> DataFrame:
    """Decode topic records (binary ``value``) into order columns plus ``reason``, like :func:`decode_text`.

    A value that is not valid UTF-8 is rejected with reason ``encoding``
    before any parsing; its text is returned with replacement characters.
    """
    raw = messages.select(
        *keep,
        F.col("value").cast("string").alias("_raw_text"),
    ).select(
        *keep,
        F.is_valid_utf8(F.col("_raw_text")).alias("_utf8"),
        F.make_valid_utf8(F.col("_raw_text")).alias("value_text"),
    )
    decoded = decode_text(raw, "value_text", [*keep, "_utf8", "value_text"], others)
    return decoded.select(
        *keep,
        "value_text",
        *ORDER_COLUMNS,
        *(["other"] if others else []),
        F.when(~F.col("_utf8"), "encoding").otherwise(F.col("reason")).alias("reason"),
    )


# Reference SQL (DuckDB) for the same decoding rules, used by the tests as an
# independent check. ``{source}`` is a relation with a text column ``{text}``;
# every column of the source is kept.
DECODED_ORDERS_SQL = """
SELECT *,
  CASE WHEN NOT ok_json THEN 'json'
       WHEN quantity IS NULL THEN 'quantity'
       WHEN unit_price IS NULL THEN 'unit_price'
       WHEN item_id IS NULL THEN 'item_id'
       WHEN category IS NULL THEN 'category'
       WHEN day IS NULL OR hour IS NULL THEN 'event_time' END AS reason
FROM (
  SELECT *,
    CASE WHEN regexp_full_match(substr(event_time, 1, 10), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
         THEN CAST(try_strptime(substr(event_time, 1, 10), '%Y-%m-%d') AS DATE) END AS day,
    CASE WHEN regexp_full_match(substr(event_time, 12, 2), '([01][0-9]|2[0-3])')
         THEN CAST(substr(event_time, 12, 2) AS INTEGER) END AS hour,
    quantity * unit_price AS amount
  FROM (
    SELECT src.*,
      coalesce(try(json_valid({text}) AND json_type({text}) = 'OBJECT'), false) AS ok_json,
      CASE WHEN try(json_type({text}, '$.quantity')) IN ('UBIGINT', 'BIGINT')
           THEN try(CAST(json_extract({text}, '$.quantity') AS BIGINT)) END AS quantity,
      CASE WHEN try(json_type({text}, '$.unit_price')) IN ('UBIGINT', 'BIGINT')
           THEN try(CAST(json_extract({text}, '$.unit_price') AS BIGINT)) END AS unit_price,
      CASE WHEN try(json_type({text}, '$.item_id')) = 'VARCHAR'
           THEN json_extract_string({text}, '$.item_id') END AS item_id,
      CASE WHEN try(json_type({text}, '$.category')) = 'VARCHAR'
           THEN json_extract_string({text}, '$.category') END AS category,
      CASE WHEN try(json_type({text}, '$.event_time')) = 'VARCHAR'
           THEN json_extract_string({text}, '$.event_time') END AS event_time,
      try(json_extract_string({text}, '$.order_id')) AS order_id,
      try(json_extract_string({text}, '$.user_id')) AS user_id
    FROM ({source}) AS src
  )
)
"""


def decoded_orders_sql(source: str, text: str) -> str:
    """:data:`DECODED_ORDERS_SQL` over ``source`` with its text column ``text``."""
    return DECODED_ORDERS_SQL.format(source=source, text=text)
