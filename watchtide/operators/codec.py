"""Encode events as JSON messages and decode them. All functions support batch and streaming DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchtide.schema import EVENT_FIELDS, EVENTS, TEXT_FIELDS, to_ddl

MALFORMED_JSON = "malformed_json"
BAD_TIMESTAMP = "bad_timestamp"

_JSON_WHITESPACE = r" \t\r\n"
_STRICT_JSON_OPTIONS = """map(
    'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', '_faulty')"""
_WIRE_SCHEMA = to_ddl(
    EVENT_FIELDS | {"timestamp": "string", "_end": "string", "_faulty": "string"}
)

# Spark's JSON parser ignores anything after the first value. To detect trailing content, insert a sentinel field
# before the last brace, where it is parsed only if that brace closes the first value. The sentinel is the
# message's own hash, so it will not appear in the payload by accident.
_END_SENTINEL = "CAST(xxhash64(msg_value) AS STRING)"
_AFTER_LAST_BRACE = "substring_index(msg_value, '}', -1)"
_BEFORE_LAST_BRACE = "substr(CAST(msg_value AS BINARY), 1, octet_length(msg_value) - octet_length(_tail) - 1)"
_JSON_WITH_SENTINEL = (
    f"""concat(CAST({_BEFORE_LAST_BRACE} AS STRING), ',"_end":"', _mark, '"}}')"""
)

# An invalid duration marks the record as corrupt even if a later duplicate key overrides it. Detect that case by
# reparsing the few corrupt records with the duration as a variant.
_CORRUPT_FIELD_IS_OVERRIDDEN = f"""exists(
    array(from_json(_faulty, 'duration_seconds variant, _faulty string', {_STRICT_JSON_OPTIONS})),
    again -> again._faulty IS NULL AND CASE coalesce(schema_of_variant(again.duration_seconds), 'VOID')
        WHEN 'VOID' THEN true WHEN 'BIGINT' THEN try_cast(again.duration_seconds AS INT) IS NOT NULL END)"""
_WELL_FORMED = f"_end = _mark AND btrim(_tail, '{_JSON_WHITESPACE}') = '' AND (_faulty IS NULL OR {_CORRUPT_FIELD_IS_OVERRIDDEN})"

# The parser round-trips numbers through a double, which changes their text. If a string field starts like a
# number, reparse the message with those values quoted. Any character of a key may be a Unicode escape.
_TEXT_KEY_PATTERN = "|".join(
    "".join(rf"(?:{c}|\\u(?i:{ord(c):04x}))" for c in name) for name in TEXT_FIELDS
)
_NUMERIC_TEXT_FIELD_PATTERN = rf'("(?:{_TEXT_KEY_PATTERN})"[{_JSON_WHITESPACE}]*:[{_JSON_WHITESPACE}]*)(-?\d[-+.\deE]*)'
_STARTS_LIKE_NUMBER = {
    name: f"ascii({name}) BETWEEN ascii('\"') AND ascii('9')" for name in TEXT_FIELDS
}
_PARSE_WITH_QUOTED_NUMBERS = f"""CASE WHEN {" OR ".join(_STARTS_LIKE_NUMBER.values())} THEN from_json(
    regexp_replace(msg_value, r'{_NUMERIC_TEXT_FIELD_PATTERN}', '$1"$2"'), '{to_ddl(dict.fromkeys(TEXT_FIELDS, "string"))}') END"""

# Spark's cast also accepts strings such as '2024', so validate the timestamp format first.
_HOUR_MINUTE_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d"
_ISO_TIME_PATTERN = rf"\A(?!0000)\d{{4}}-\d\d-\d\d[T ]{_HOUR_MINUTE_PATTERN}:[0-5]\d(?:\.\d+)?(?:Z|[+-]{_HOUR_MINUTE_PATTERN})?\z"
_LOCAL_TIME = "try_cast(left(timestamp, 19) AS TIMESTAMP_NTZ)"
_UTC_TIME = f"""CASE
    WHEN timestamp NOT RLIKE r'{_ISO_TIME_PATTERN}' THEN NULL
    WHEN substr(timestamp, -6, 1) IN ('+', '-')
        THEN {_LOCAL_TIME} - try_cast(right(timestamp, 6) AS INTERVAL HOUR TO MINUTE)
    ELSE {_LOCAL_TIME} END"""

# Adding the sentinel to an empty object yields invalid JSON, but its real reject reason is the missing timestamp.
_EMPTY_OBJECT_PATTERN = (
    rf"\A[{_JSON_WHITESPACE}]*\{{[{_JSON_WHITESPACE}]*\}}[{_JSON_WHITESPACE}]*\z"
)
_REJECT_REASON = f"""CASE
    WHEN _well_formed AND timestamp BETWEEN TIMESTAMP_NTZ '0001-01-01' AND TIMESTAMP_NTZ '9999-12-31 23:59:59'
        THEN NULL
    WHEN _well_formed OR msg_value RLIKE r'{_EMPTY_OBJECT_PATTERN}' THEN '{BAD_TIMESTAMP}'
    ELSE '{MALFORMED_JSON}' END"""


def encode_events(events: DataFrame) -> DataFrame:
    """Encode each event as a message: ``msg_key`` is the user ID and ``msg_value`` a JSON object of all nine fields."""
    fields = [
        _format_iso_timestamp(name).alias(name) if name == "timestamp" else name
        for name in EVENT_FIELDS
    ]
    return events.select(
        F.col("user_id").alias("msg_key"),
        F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).alias("msg_value"),
    )


def decode_messages(messages: DataFrame) -> DataFrame:
    """Add the parsed event columns and a ``reject_reason``, which is null for valid messages.

    A message must be exactly one strict JSON object whose duration is absent, null or a 32-bit integer;
    otherwise it is rejected as ``malformed_json``. Its timestamp must be a valid ISO date-time; otherwise it is
    rejected as ``bad_timestamp``. Timestamps are converted to UTC and truncated to seconds. Missing string fields
    default to '', numbers in string fields are preserved verbatim, and unknown keys are ignored.
    """
    passthrough_columns = [f"`{name}`" for name in messages.columns]
    text_exprs = [
        f"coalesce(if({looks_numeric}, _quoted.{name}, {name}), '') AS {name}"
        for name, looks_numeric in _STARTS_LIKE_NUMBER.items()
    ]
    helper_exprs = (
        f"{_PARSE_WITH_QUOTED_NUMBERS} AS _quoted",
        f"{_WELL_FORMED} AS _well_formed",
    )
    normalized_fields = (
        f"inline(array(struct({', '.join(text_exprs)}, {_UTC_TIME} AS timestamp)))"
    )
    # Single-row generators block predicate pushdown, which would otherwise evaluate the parsers twice.
    return (
        _parse_json_fields(messages, _WIRE_SCHEMA)
        .selectExpr(*passthrough_columns, *EVENT_FIELDS, *helper_exprs)
        .selectExpr(
            *passthrough_columns, "duration_seconds", "_well_formed", normalized_fields
        )
        .selectExpr(
            *passthrough_columns,
            *EVENT_FIELDS,
            "CAST(timestamp AS DATE) AS event_date",
            f"{_REJECT_REASON} AS reject_reason",
        )
    )


def is_accepted() -> Column:
    """Return a predicate matching decoded messages that contain a valid event."""
    return F.isnull("reject_reason")


def filter_accepted(decoded: DataFrame) -> DataFrame:
    """Return the accepted messages, without the raw payload and reject reason."""
    return decoded.filter(is_accepted()).drop("msg_value", "reject_reason")


def rejected(decoded: DataFrame) -> DataFrame:
    """Return the rejected messages with their original columns and reject reason."""
    return decoded.filter(~is_accepted()).drop(*EVENTS)


def clear_accepted_payloads(decoded: DataFrame) -> DataFrame:
    """Null out the raw payload of accepted messages, which halves the amount of data to cache."""
    return decoded.withColumn("msg_value", F.when(~is_accepted(), F.col("msg_value")))


def parse_events(messages: DataFrame) -> DataFrame:
    """Parse valid messages into events, keeping each message's position, key and arrival time."""
    return filter_accepted(decode_messages(messages))


def with_field_types(messages: DataFrame) -> DataFrame:
    """Keep messages that are exactly one strict JSON object and add ``field_types``, a map of key to JSON type.

    The types are string, number, boolean, null, object and array. For duplicate keys, the last value is used.
    """
    is_object = (
        f"_end = _mark AND btrim(_tail, '{_JSON_WHITESPACE}') = '' AND _faulty IS NULL"
    )
    # The parser returns every value as a string, so prefix JSON strings with 's' to distinguish them from other types.
    tagged_json = r"""regexp_replace(msg_value, r'"((?:[^"\\]++|\\.)*+")', '"s$1')"""
    json_type = """CASE left(coalesce(entry.value, 'n'), 1) WHEN 's' THEN 'string' WHEN 'n' THEN 'null'
        WHEN '{' THEN 'object' WHEN '[' THEN 'array' WHEN 't' THEN 'boolean' WHEN 'f' THEN 'boolean'
        ELSE 'number' END"""
    typed_entries = f"transform(map_entries(_values), (entry, i) -> (substr(entry.key, 2) AS key, i AS i, {json_type} AS kind))"
    last_entry_per_key = "filter(_entries, (entry, i) -> entry.key IS DISTINCT FROM get(_entries, i + 1).key)"
    return (
        _parse_json_fields(messages, "_end string, _faulty string")
        .filter(f"({is_object}) OR msg_value RLIKE r'{_EMPTY_OBJECT_PATTERN}'")
        .withColumn(
            "_values", F.expr(f"from_json({tagged_json}, 'map<string, string>')")
        )
        .withColumn("_entries", F.sort_array(F.expr(typed_entries)))
        .withColumn(
            "field_types",
            F.expr(
                f"map_from_entries(transform({last_entry_per_key}, e -> (e.key, e.kind)))"
            ),
        )
        .select(*messages.columns, "field_types")
    )


def _parse_json_fields(messages: DataFrame, schema_ddl: str) -> DataFrame:
    """Add the payload fields in ``schema_ddl``, plus ``_mark`` and ``_tail`` for detecting trailing content."""
    with_sentinel = messages.selectExpr(
        "*", f"{_END_SENTINEL} AS _mark", f"{_AFTER_LAST_BRACE} AS _tail"
    )
    return with_sentinel.selectExpr(
        "*",
        f"inline(array(from_json({_JSON_WITH_SENTINEL}, '{schema_ddl}', {_STRICT_JSON_OPTIONS})))",
    )


def _format_iso_timestamp(column: str) -> Column:
    """Format a timestamp column as an ISO string, with six fractional digits unless they are all zero."""
    text = F.replace(F.col(column).cast("string"), F.lit(" "), F.lit("T"))
    return F.when(text.contains("."), F.rpad(text, 26, "0")).otherwise(text)
