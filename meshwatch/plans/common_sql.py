"""DuckDB SQL fragments shared by the ``*_sql`` modules."""

from meshwatch.records import MEASURE_KEYS, MEASURES


def is_object(expr: str) -> str:
    """Check whether a string expression is a JSON object."""
    return f"(CASE WHEN json_valid({expr}) THEN json_type({expr}) = 'OBJECT' ELSE false END)"


def json_entries(table: str, id_col: str) -> str:
    """Explode each payload into top-level ``key`` and ``value`` rows, keeping the last of duplicate keys."""
    return f"""(
        SELECT {id_col}, entry.key, arg_max(coalesce(entry.value, 'null'::JSON), entry.id) AS value
        FROM {table}, json_each(CASE WHEN {is_object("payload")} THEN payload END) AS entry
        GROUP BY ALL)"""


def json_objects(table: str, id_col: str = "message_id") -> str:
    """Select the rows whose payload is a JSON object, adding the parsed object as ``doc``."""
    return f"""(
        SELECT source.*, coalesce(docs.doc, '{{}}'::JSON) AS doc
        FROM {table} AS source
        LEFT JOIN (
            SELECT {id_col}, json_group_object(key, value) AS doc FROM {json_entries(table, id_col)} GROUP BY 1
        ) AS docs USING ({id_col})
        WHERE {is_object("payload")})"""


def as_number(value: str) -> str:
    """Cast a JSON number to a double; other JSON types become null."""
    return f"CASE WHEN json_type({value}) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN ({value})::DOUBLE END"


def as_string(value: str) -> str:
    """Decode a JSON string; other JSON types become null."""
    return f"CASE WHEN json_type({value}) = 'VARCHAR' THEN json_extract_string({value}, '$') END"


def json_type_name(value: str) -> str:
    """Return the name of a value's JSON type."""
    return f"""CASE WHEN json_type({value}) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        WHEN json_type({value}) = 'VARCHAR' THEN 'string' ELSE lower(json_type({value})) END"""


def number(key: str) -> str:
    """Extract the number at ``key`` from ``doc``."""
    return as_number(f"json_extract(doc, '/{key}')")


def text(key: str) -> str:
    """Extract the string at ``key`` from ``doc``."""
    return as_string(f"json_extract(doc, '/{key}')")


def correlation(x: str, y: str) -> str:
    """Build a Pearson correlation aggregate that is null if either input is constant."""
    return (
        f"CASE WHEN min({x}) < max({x}) AND min({y}) < max({y}) THEN corr({x}, {y}) END"
    )


NUMBER_BY_NAME = as_number("json_extract(doc, '/' || name)")
LABEL = f"CASE {number('Is_Malicious')} WHEN 0 THEN 0 WHEN 1 THEN 1 END"
PREDICTION = f"CASE {number('prediction')} WHEN 0 THEN 0 WHEN 1 THEN 1 END"
SENSOR_ID = f"CASE WHEN {number('sensorId')} % 1 = 0 THEN try_cast(doc -> 'sensorId' AS BIGINT) END"
EVENT_TIME = rf"""CASE WHEN regexp_full_match({text("DATE_TIME")}, '\d{{4}}-\d\d-\d\d \d\d:\d\d:\d\d')
    THEN try_strptime(doc ->> 'DATE_TIME', '%Y-%m-%d %H:%M:%S') END"""

MEASURE_COLUMNS = ", ".join(MEASURES)
SENSOR_OBJECTS = json_objects("sensor_messages")

# The messages on clients' training and prediction topics, as typed records.
CLIENT_RECORDS = f"""(
    SELECT message_id,
        regexp_extract(topic, '^sensor_(train|pred)_', 1) AS data_type,
        regexp_replace(topic, '^sensor_(train|pred)_', '') AS client_id,
        {EVENT_TIME} AS event_time,
        {SENSOR_ID} AS sensor_id,
        {text("IP_Address")} AS ip_address,
        {", ".join(f"{number(key)} AS {key.lower()}" for key in MEASURE_KEYS)},
        {text("Pinged_IP")} AS pinged_ip,
        {LABEL} AS is_malicious
    FROM {SENSOR_OBJECTS}
    WHERE regexp_matches(topic, '^sensor_(train|pred)_'))"""


def to_utc(timestamp_col: str) -> str:
    """Convert a timestamp column to a timezone-naive UTC timestamp."""
    return f"make_timestamp(epoch_us({timestamp_col}))"
