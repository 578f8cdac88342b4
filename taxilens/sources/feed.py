"""The raw trip message feed and its parser.

Each message carries one trip as a JSON object. A payload is well formed when
it is a complete JSON object and every trip field present has the declared
kind: whole numbers for the id and code fields, numbers for the amounts,
``YYYY-MM-DDTHH:MM:SS`` text for the two times, text for the flag. JSON null
and missing fields give NULL; unknown fields are ignored.

Parsing is JVM-side: one ``from_json`` pass with the trip schema finds the
values and, through Spark's corrupt-record column, values of the wrong kind.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from taxilens.sources.trips import TRIP_COLUMNS

FEED_SCHEMA = T.StructType(
    [
        T.StructField("msg_offset", T.LongType(), True),
        T.StructField("feed_partition", T.IntegerType(), True),
        T.StructField("received_at", T.TimestampNTZType(), True),
        T.StructField("msg_key", T.StringType(), True),
        T.StructField("payload", T.StringType(), True),
    ]
)

# Text form of the two trip times in the payload.
TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$"

# A text field whose value starts with anything but a quote or ``null`` has
# another kind (a number, an object, a boolean).
_TEXT_FIELD_NOT_TEXT = r'(?<!\\)"{name}"\s*:\s*[^"\sn]'

_CORRUPT = "_corrupt_record"

# The payload read with the trip schema, times as text, plus the corrupt-record
# column that Spark fills when a value does not have its field's kind or the
# text is not a JSON object.
_TYPED_SCHEMA = T.StructType(
    [T.StructField(n, T.StringType() if isinstance(t, T.TimestampNTZType) else t, True) for n, t in TRIP_COLUMNS]
    + [T.StructField(_CORRUPT, T.StringType(), True)]
)
# The payload with every field as text: tells a present value from a missing one.
_TEXT_SCHEMA = T.StructType(
    [T.StructField(n, T.StringType(), True) for n, _ in TRIP_COLUMNS] + [T.StructField(_CORRUPT, T.StringType(), True)]
)
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_PERMISSIVE = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT} | _STRICT


def _is_one_value(payload: Column) -> Column:
    """Nothing but one JSON value; the object parser stops at the end of the first one."""
    values = F.from_json(F.concat(F.lit("["), payload, F.lit("]")), "array<string>", _STRICT)
    return F.coalesce(F.size(values) == 1, F.lit(False))


def _text_field_not_text(payload: Column, name: str) -> Column:
    """The top-level field has another kind than text.

    The pattern also matches inside other fields, so it only picks the
    payloads whose own field is worth looking up.
    """
    value = F.variant_get(F.try_parse_json(payload), f"$.{name}", "variant")
    kind = F.schema_of_variant(value)
    looked_up = F.coalesce(~kind.isin("STRING", "VOID"), F.lit(False))
    return F.when(payload.rlike(_TEXT_FIELD_NOT_TEXT.format(name=name)), looked_up).otherwise(F.lit(False))


def parse_feed(feed: DataFrame) -> DataFrame:
    """Add the 19 trip fields, ``well_formed`` and ``problem`` to feed messages.

    ``problem`` is ``null_payload``, ``not_a_json_object`` or the
    comma-separated names of fields of the wrong kind; NULL when well
    formed. Trip fields are NULL for messages that are not well formed.

    Each payload is read once with the trip schema (``from_json``); Spark
    marks the record corrupt when a number or whole-number field holds
    another kind of value, or the text is not a complete JSON object. Only
    such records are read a second time, all fields as text, to name the
    fields at fault. The two times are checked against their text form and
    the flag against being a JSON string. Works on batch and streaming
    DataFrames alike.
    """
    staged = feed.withColumn("_t", F.from_json(F.col("payload"), _TYPED_SCHEMA, _PERMISSIVE))
    corrupt = F.col(f"_t.{_CORRUPT}").isNotNull() | F.col("_t").isNull()
    staged = staged.withColumn(
        "_x", F.when(corrupt, F.from_json(F.col("payload"), _TEXT_SCHEMA, _PERMISSIVE))
    )
    not_object = corrupt & (F.col("_x").isNull() | F.col(f"_x.{_CORRUPT}").isNotNull())
    not_object = not_object | ~_is_one_value(F.col("payload"))
    bad_fields = []
    for name, dtype in TRIP_COLUMNS:
        typed = F.col(f"_t.{name}")
        if isinstance(dtype, T.TimestampNTZType):
            bad = typed.isNotNull() & (~typed.rlike(TIME_PATTERN) | typed.try_cast("timestamp_ntz").isNull())
        elif isinstance(dtype, T.StringType):
            bad = _text_field_not_text(F.col("payload"), name)
        else:
            bad = corrupt & typed.isNull() & F.col(f"_x.{name}").isNotNull()
        bad_fields.append(F.when(bad, F.lit(name)))
    field_problems = F.concat_ws(",", F.array(*bad_fields))
    problem = (
        F.when(F.col("payload").isNull(), F.lit("null_payload"))
        .when(not_object, F.lit("not_a_json_object"))
        .when(field_problems != F.lit(""), field_problems)
    )
    checked = staged.withColumn("problem", problem).withColumn("well_formed", F.col("problem").isNull())

    def value(name: str, dtype: T.DataType) -> Column:
        v = F.col(f"_t.{name}")
        return v.try_cast("timestamp_ntz") if isinstance(dtype, T.TimestampNTZType) else v

    return checked.select(
        *feed.columns,
        "well_formed",
        "problem",
        *[F.when(F.col("well_formed"), value(n, t)).alias(n) for n, t in TRIP_COLUMNS],
    )


def first_deliveries(feed: DataFrame) -> DataFrame:
    """Messages that are the lowest-offset delivery of their ``msg_key``.

    Planned as a group-limited ``row_number() = 1``: each task keeps one
    message per key before the shuffle, so a key delivered very often never
    reaches one task whole.
    """
    from pyspark.sql import Window

    w = Window.partitionBy("msg_key").orderBy(F.col("msg_offset").asc())
    return feed.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
