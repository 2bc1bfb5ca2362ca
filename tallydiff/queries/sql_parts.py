"""Shared DuckDB SQL fragments used to compute expected query results."""

WORDS = r"""(
    SELECT *, unnest(regexp_extract_all(line, '\w+')) AS word FROM text_lines
)"""

SNAPSHOT_FIELDS = "['app_id', 'order_num', 'dau', 'deal_user_cnt', 'dt']"

COMPARISON_COLUMNS = """
    c.app_id, c.order_num, c.dau, c.deal_user_cnt, c.dt,
    b.app_id AS base_app_id, b.order_num AS base_order_num, b.dau AS base_dau,
    b.deal_user_cnt AS base_deal_user_cnt, b.dt AS base_dt
"""

UNPIVOTED_METRICS = """
    unnest(['order_num', 'dau', 'deal_user_cnt']) AS column_name,
    unnest([c.order_num, c.dau, c.deal_user_cnt]) AS curr_value,
    unnest([b.order_num, b.dau, b.deal_user_cnt]) AS base_value
"""


def token_list(line: str) -> str:
    """Return SQL that splits a line into a list of tokens."""
    return rf"""
        CASE WHEN {line} = '' OR regexp_matches({line}, '^\W+\w')
             THEN list_prepend('', regexp_extract_all({line}, '\w+'))
             ELSE regexp_extract_all({line}, '\w+') END"""


def parse_integer(expr: str) -> str:
    """Return SQL that casts a string of one to nine digits to BIGINT, or yields null otherwise."""
    return f"CASE WHEN regexp_full_match({expr}, '[0-9]{{1,9}}') THEN CAST({expr} AS BIGINT) END"


def json_of_type(expr: str, json_type: str) -> str:
    """Return SQL that parses a string as JSON, or yields null if malformed or of another type."""
    parsed_json = f"TRY_CAST({expr} AS JSON)"
    return f"CASE WHEN json_type({parsed_json}) = '{json_type}' THEN {parsed_json} END"


def json_members(source: str, id_cols: str, json_col: str) -> str:
    """Return a subquery that explodes JSON objects into one row per key.

    Each row has the ``key``, ``type``, ``value`` and decoded ``string``. For duplicate keys, only
    the last occurrence is kept.
    """
    return f"""(
        SELECT {id_cols}, m.key, m.type, m.value,
               CASE WHEN m.type = 'VARCHAR' THEN m.value ->> '$' END AS string
        FROM {source}, json_each({json_of_type(json_col, "OBJECT")}) m
        QUALIFY row_number() OVER (PARTITION BY {id_cols}, m.key ORDER BY m.id DESC) = 1
    )"""


def json_elements(source: str, id_cols: str, json_col: str) -> str:
    """Return a subquery that explodes JSON arrays into ``pos``, ``element_type`` and ``element``."""
    return f"""(
        SELECT {id_cols}, CAST(e.key AS INTEGER) AS pos, e.type AS element_type, e.value AS element
        FROM {source}, json_each({json_of_type(json_col, "ARRAY")}) e
    )"""


def pivot_snapshot_fields(name_col: str, value_col: str) -> str:
    """Return SQL aggregates that pivot long-form rows into the five snapshot columns."""
    return ", ".join(
        f"max({value_col}) FILTER ({name_col} = '{field}') AS {field}"
        for field in ("app_id", "order_num", "dau", "deal_user_cnt", "dt")
    )


VALID_RECORDS = f"""(
    SELECT record_id, side, app_id, order_num, dau, deal_user_cnt, dt, received_at
    FROM metric_records JOIN (
        SELECT record_id, {pivot_snapshot_fields("key", "string")}
        FROM {json_members("metric_records", "record_id", "body")}
        WHERE key IN {SNAPSHOT_FIELDS}
        GROUP BY record_id HAVING count(string) = 5
    ) USING (record_id)
)"""

PAYLOAD_ELEMENTS = json_elements("snapshot_payloads", "payload_id", "payload")
PAYLOAD_MEMBERS = json_members(PAYLOAD_ELEMENTS, "payload_id, pos", "element")

TYPED_REPORTS = f"""(
    SELECT app_id, CAST(try_strptime('2024' || dt, '%Y%m%d') AS DATE) AS report_date,
           {parse_integer("order_num")} AS order_num, {parse_integer("dau")} AS dau,
           {parse_integer("deal_user_cnt")} AS deal_user_cnt, report_id, received_at
    FROM app_reports
    WHERE app_id IS NOT NULL AND regexp_full_match(dt, '[0-9]{{4}}') AND report_date IS NOT NULL
)"""

DAILY_METRICS = f"""(
    SELECT * FROM {TYPED_REPORTS}
    WINDOW newest AS (PARTITION BY app_id, report_date ORDER BY received_at DESC, report_id DESC)
    QUALIFY row_number() OVER newest = 1
)"""
