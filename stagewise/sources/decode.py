"""Decoding message text into typed rows.

A string field must hold a JSON string, a measure a JSON number, and either may be
missing or null.  ``from_json`` cannot enforce this (it silently turns a number
into text and a quoted number into NULL).  It only reads plain messages, whose text a
regular expression has found to be one flat object with fields of these types.

Any other payload is parsed once into a VARIANT with ``try_parse_json``.  The parser stops
after the first value, so the text is parsed as the only element of a list: text
after the object then makes it invalid.  One pass over the list takes out the declared fields, and
``schema_of_variant`` checks their types.  This takes over twice as long.

A message is identified by ``(topic_partition, msg_offset)``; a row landed twice
is one message.  Invalid messages never produce a decoded row; depending on
``on_invalid`` they are dropped, fail the job, or are routed to quarantine by
:func:`quarantine`.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stagewise.functions.timecols import parse_plant_time
from stagewise.sources.topics import MESSAGE_COLUMNS, TopicSpec

_NUMBER_OR_NULL = r"^(VOID\z|BIGINT|INT|SMALLINT|TINYINT|DECIMAL|DOUBLE|FLOAT)"

# A JSON number and nothing else; \z, unlike $, allows no line break after it.
_NUMBER_TEXT = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"

INVALID_MODES = ("drop", "fail")

# In plain messages: a string without escapes, and a number with at most 15 digits, which every parser turns into the same double.
# Control characters are listed one by one, and the repetition is greedy: Java tests such a class faster than one with a range.
_CONTROL = "".join(f"\\x{code:02x}" for code in range(32))
_PLAIN_STRING = rf'"[^"\\{_CONTROL}]*"'
_PLAIN_NUMBER = r"(?![-.0-9]{17}|-[.0]*+[^.0-9])-?(?:0|[1-9][0-9]{0,14}+)(?:\.[0-9]++)?+"


def _plain_object(spec: TopicSpec) -> str:
    """A pattern for one flat object without escapes whose declared fields have the right JSON types.

    It needn't cover every valid message.  The number of fields is limited because each takes stack space."""
    strings, numbers = "|".join(spec.string_fields), "|".join(spec.number_fields)
    kinds = [f'"(?:{strings})": ?+(?:{_PLAIN_STRING}|null)']
    if numbers:
        kinds.append(f'"(?:{numbers})": ?+(?:{_PLAIN_NUMBER}|null)')
    kinds.append(f'(?!"(?:{"|".join(spec.fields)})"){_PLAIN_STRING}: ?+(?:{_PLAIN_STRING}|{_PLAIN_NUMBER}|null|true|false)')
    field = f"(?:{'|'.join(kinds)})"
    return rf"\A\{{{field}(?:, ?+{field}){{0,50}}+\}}\z"


def _plain_fields(spec: TopicSpec) -> Column:
    """The declared fields of a plain message; NULL for any other."""
    declared = ", ".join(f"{name} {'double' if name in spec.number_fields else 'string'}" for name in spec.fields)
    return F.when(F.col("value").rlike(_plain_object(spec)), F.from_json("value", declared))


def _closed_once() -> Column:
    """False for a text that closes the list around it by itself; such a text is rare, and only it is parsed once more."""
    closes = F.col("value").rlike(r"\}\s*\]")
    return F.when(closes, F.expr("try_parse_json(concat('{\"v\":', value, '}')) IS NOT NULL")).otherwise(True)


def _one_object() -> Column:
    """True when the text is one JSON object; false or NULL otherwise."""
    first = F.expr("schema_of_variant(variant_get(__payload, '$[0]'))").startswith("OBJECT")
    return F.coalesce(first, F.lit(False)) & F.expr("variant_get(__payload, '$[1]') IS NULL") & _closed_once()


def _checked_fields(spec: TopicSpec, objects: Column, closed_once: Column) -> Column:
    """The typed fields, and ``is_valid``: whether there is one JSON object and its declared fields have the right JSON types."""
    fields, typed = F.get(objects, F.lit(0)), []
    ok = (F.size(objects) == 1) & fields.isNotNull() & closed_once
    for name in spec.fields:
        kind = F.coalesce(F.schema_of_variant(fields[name]), F.lit("VOID"))
        is_number = name in spec.number_fields
        ok = ok & (kind.rlike(_NUMBER_OR_NULL) if is_number else kind.isin("STRING", "VOID"))
        typed.append(F.try_variant_get(fields[name], "$", "double" if is_number else "string").alias(name))
    return F.struct(F.coalesce(ok, F.lit(False)).alias("is_valid"), *typed)


@contextmanager
def _repeated_fields(spark: SparkSession):
    """Parsers built inside accept an object that repeats a field, and keep its last value.

    A parser takes over this setting when it is built, so the session's own is restored at once."""
    name = "spark.sql.variant.allowDuplicateKeys"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def with_payload(messages: DataFrame, text: Column | None = None) -> DataFrame:
    """Add ``__payload``: the text (by default ``value``) in a one-element list as VARIANT, NULL when not JSON.

    The parse sits in a one-element ``explode``: a later filter cannot be pushed below the
    generator that produces ``__payload``, so the optimiser never inlines the parse into each use of it.
    """
    listed = F.concat(F.lit("["), F.col("value") if text is None else text, F.lit("]"))
    with _repeated_fields(messages.sparkSession):
        return messages.select(*messages.columns, F.explode(F.array(F.try_parse_json(listed))).alias("__payload"))


def with_fields(messages: DataFrame, spec: TopicSpec) -> DataFrame:
    """Add ``__fields``, the declared fields with their types, ``is_valid`` and ``event_time``.

    The text is parsed once per row, or twice if it closes a list of its own, in a one-element ``explode`` as in
    :func:`with_payload`.  The last one types the fields, so that no VARIANT leaves it.  Spark takes a VARIANT column for
    2 kB a row, and so would take the rows without it for far smaller than they are, and broadcast whole topics in joins.
    """
    declared = "struct<" + ", ".join(f"{name}: variant" for name in spec.fields) + ">"
    plain = F.col("__plain").isNotNull()
    typed = F.struct(F.lit(True).alias("is_valid"), *[F.col(f"__plain.{name}") for name in spec.fields])
    with _repeated_fields(messages.sparkSession):
        objects = F.try_variant_get("__payload", "$", f"array<{declared}>")
        parsed = messages.select(*messages.columns, F.explode(F.array(_plain_fields(spec))).alias("__plain"))
        parsed = with_payload(parsed, F.when(~plain, F.col("value")))
        # one explode per step, so that each is worked out once
        parsed = parsed.select(*messages.columns, "__plain", F.explode(F.array(objects)).alias("__objects"))
        checked = _checked_fields(spec, F.col("__objects"), _closed_once())
        parsed = parsed.select(*messages.columns, F.explode(F.array(F.when(plain, typed).otherwise(checked))).alias("__fields"))
        time = parse_plant_time(F.col(f"__fields.{spec.time_field}"))
        return parsed.select(*messages.columns, "__fields", F.col("__fields.is_valid"), F.explode(F.array(time)).alias("event_time"))


def decode(messages: DataFrame, spec: TopicSpec, *, on_invalid: str = "drop",
           dedupe: bool = True) -> DataFrame:
    """Typed rows of the valid messages of one topic.

    Columns: the message coordinates, the declared payload fields in order, and
    ``event_time`` (TIMESTAMP_NTZ, NULL when the time text is unusable).

    ``dedupe=False`` keeps rows landed twice; callers use it when a later
    shuffle on the payload content removes the copies more cheaply (copies are
    whole-row duplicates, so they land in the same partition of any such
    shuffle).
    """
    if on_invalid not in INVALID_MODES:
        raise ValueError(f"on_invalid must be one of {INVALID_MODES}, got {on_invalid!r}")
    parsed = with_fields(messages, spec)
    if on_invalid == "fail":
        parsed = parsed.withColumn(
            "is_valid",
            F.when(F.col("is_valid"), F.lit(True)).otherwise(
                F.raise_error(F.concat(F.lit(f"invalid message on {spec.topic}: partition "),
                                       F.col("topic_partition").cast("string"), F.lit(" offset "),
                                       F.col("msg_offset").cast("string")))
            ),
        )
    out = parsed.where("is_valid").select(
        "topic_partition", "msg_offset", "published_at", *[F.col(f"__fields.{name}") for name in spec.fields], "event_time"
    )
    if dedupe:
        out = out.dropDuplicates(["topic_partition", "msg_offset"])
    return out


def quarantine(messages: DataFrame, spec: TopicSpec, *, dedupe: bool = True) -> DataFrame:
    """The messages of one topic that fail decoding, raw text unchanged."""
    out = (
        with_fields(messages, spec)
        .where(~F.col("is_valid"))
        .select(F.lit(spec.topic).alias("topic"), *MESSAGE_COLUMNS)
    )
    if dedupe:
        out = out.dropDuplicates(["topic_partition", "msg_offset"])
    return out


def classify(messages: DataFrame, spec: TopicSpec) -> DataFrame:
    """Every landed row with its validity, event time and equipment (NULL when invalid).

    Used by quality reports and landing, which need valid and invalid messages
    side by side.  Rows landed twice are kept.
    """
    parsed = with_fields(messages, spec)
    return parsed.select(
        F.lit(spec.topic).alias("topic"),
        *MESSAGE_COLUMNS,
        "is_valid",
        F.when(F.col("is_valid"), F.col("event_time")).alias("event_time"),
        F.when(F.col("is_valid"), F.col(f"__fields.{spec.equipment_field}")).alias("equipment"),
    )


def unquote_numbers(messages: DataFrame, spec: TopicSpec) -> DataFrame:
    """The messages with every measure that was sent as a JSON string written as the number it holds.

    Only strings that are exactly a JSON number are unquoted.  The new text holds the declared fields alone; a text that
    is not one JSON object stays as it is.  Whether a mended message is valid is for :func:`decode` to say.
    """
    fields = []
    for name in spec.fields:
        field = F.expr(f"variant_get(__payload, '$[0].{name}')")
        shown = F.to_json(field)
        if name in spec.number_fields:
            text = F.expr(f"try_variant_get(__payload, '$[0].{name}', 'string')")
            quoted = (F.schema_of_variant(field) == "STRING") & text.rlike(_NUMBER_TEXT)
            shown = F.when(quoted, text).otherwise(shown)
        fields.append(F.concat(F.lit(f'"{name}":'), shown))
    mended = F.concat(F.lit("{"), F.concat_ws(",", *fields), F.lit("}"))
    parsed = with_payload(messages)
    return parsed.withColumn("value", F.when(_one_object(), mended).otherwise(F.col("value"))).select(*messages.columns)


def sent_fields(messages: DataFrame) -> DataFrame:
    """``fields`` of every message that is one JSON object: the distinct (name, JSON type) pairs at its top level.

    Read as a map, the object keeps a repeated field with each of its values.
    """
    with _repeated_fields(messages.sparkSession):
        parsed = messages.select(
            *messages.columns, F.explode(F.array(F.expr("try_parse_json(concat('[', value, ']'))"))).alias("__payload")
        ).where(_one_object())
        entries = F.map_entries(F.from_json("value", "map<string, variant>"))
    kind = F.expr("""transform(__entries, e -> named_struct('field', e.key, 'json_type', CASE
        WHEN e.value IS NULL OR schema_of_variant(e.value) = 'VOID' THEN 'null'
        WHEN schema_of_variant(e.value) = 'STRING' THEN 'string'
        WHEN schema_of_variant(e.value) = 'BOOLEAN' THEN 'boolean'
        WHEN startswith(schema_of_variant(e.value), 'OBJECT') THEN 'object'
        WHEN startswith(schema_of_variant(e.value), 'ARRAY') THEN 'array'
        ELSE 'number' END))""")
    return parsed.withColumn("__entries", entries).select(*messages.columns, F.array_distinct(kind).alias("fields"))
