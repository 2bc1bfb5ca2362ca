"""Queries over batches of requests that each compare two JSON array payloads."""

from pyspark.sql import DataFrame, SparkSession

from tallydiff.operators.lineage import resolve_baseline_lineage
from tallydiff.operators.requests import RequestBatch
from tallydiff.plans.sizing import ensure_parallelism
from tallydiff.queries.sql_parts import PAYLOAD_MEMBERS, json_of_type, parse_integer
from tallydiff.sources.tables import read_table

_CHECKED_REQUESTS = f"""
WITH cells AS MATERIALIZED {PAYLOAD_MEMBERS},
sizes AS (
    SELECT payload_id, CAST(json_array_length({json_of_type("payload", "ARRAY")}) AS BIGINT) AS n
    FROM snapshot_payloads WHERE payload IS NOT NULL
),
layouts AS (SELECT payload_id, list(key) AS names FROM cells WHERE pos = 0 GROUP BY payload_id),
strings AS (SELECT payload_id, key, count(string) AS n FROM cells GROUP BY payload_id, key),
checked AS (
    SELECT r.*, names, c.n AS n_curr, b.n AS n_base,
           CASE WHEN c.payload_id IS NULL OR b.payload_id IS NULL THEN 'missing_payload'
                WHEN c.n IS NULL OR b.n IS NULL THEN 'malformed'
                WHEN c.n = 0 THEN 'empty_current'
                WHEN names IS NULL OR 'app_id' NOT IN names THEN 'no_key'
                WHEN list_has_any(names, ['base_' || name FOR name IN names]) THEN 'name_clash'
                WHEN len(names) * (c.n + b.n) <> (
                    SELECT sum(s.n * (CAST(s.payload_id = r.curr_payload_id AS INTEGER)
                                      + CAST(s.payload_id = r.base_payload_id AS INTEGER)))
                    FROM strings s
                    WHERE s.payload_id IN (r.curr_payload_id, r.base_payload_id) AND s.key IN names
                ) THEN 'bad_record'
                ELSE 'ok' END AS status
    FROM compare_requests r
    LEFT JOIN sizes c ON c.payload_id = r.curr_payload_id
    LEFT JOIN sizes b ON b.payload_id = r.base_payload_id
    LEFT JOIN layouts l ON l.payload_id = r.curr_payload_id
),
apps AS (SELECT payload_id, pos, string AS app_id FROM cells WHERE key = 'app_id'),
pairs AS (
    SELECT r.*, c.pos AS curr_pos, b.pos AS base_pos, c.app_id
    FROM checked r
    JOIN apps c ON c.payload_id = r.curr_payload_id
    JOIN apps b ON b.payload_id = r.base_payload_id AND b.app_id = c.app_id
    WHERE status = 'ok'
),
fields AS (
    SELECT request_id, curr_pos, base_pos, key AS column_name, string AS column_value
    FROM pairs JOIN cells ON payload_id = curr_payload_id AND pos = curr_pos WHERE key IN names
    UNION ALL
    SELECT request_id, curr_pos, base_pos, 'base_' || key, string
    FROM pairs JOIN cells ON payload_id = base_payload_id AND pos = base_pos WHERE key IN names
)"""

_EXPRESSION_PARTS = r"""
    regexp_extract(formula, '^ *(\w+) *= *(\w+) *([-+*]) *(\w+) *$', ['name', 'x', 'op', 'y']) AS f,
    regexp_extract(where_text, '^where +(\w+) *([=<>]) *(\w+) *$', ['a', 'op', 'b']) AS w
"""


def compare_request_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each request's status (``ok`` or a failure reason) and matched row count."""
    return _read_request_batch(spark, tables_dir).statuses()


COMPARE_REQUEST_STATUS_SQL = f"""{_CHECKED_REQUESTS}
SELECT request_id, status, CASE WHEN status = 'ok' THEN n_curr END AS n_curr,
       CASE WHEN status = 'ok' THEN n_base END AS n_base,
       CASE WHEN status = 'ok' THEN coalesce(n, 0) END AS n_pairs
FROM checked LEFT JOIN (SELECT request_id, count(*) AS n FROM pairs GROUP BY ALL) USING (request_id)
"""


def snapshot_compare_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run all requests in one batch, inferring each one's schema from its first current record."""
    return _read_request_batch(spark, tables_dir).compared_fields()


SNAPSHOT_COMPARE_REQUESTS_SQL = f"{_CHECKED_REQUESTS} SELECT * FROM fields"


def compare_requests_formula_where(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run each requested comparison with its own derived column and filter."""
    return _read_request_batch(spark, tables_dir).evaluated_pairs()


COMPARE_REQUESTS_FORMULA_WHERE_SQL = rf"""{_CHECKED_REQUESTS},
numbers AS (
    SELECT request_id, curr_pos, base_pos,
           map_from_entries(list((column_name, {parse_integer("column_value")}))) AS v
    FROM fields GROUP BY ALL
),
parsed AS (
    SELECT *, {_EXPRESSION_PARTS}
    FROM pairs JOIN numbers USING (request_id, curr_pos, base_pos)
),
evaluated AS (
    SELECT *, CASE f.op WHEN '+' THEN v[f.x] + v[f.y] WHEN '-' THEN v[f.x] - v[f.y]
                        WHEN '*' THEN v[f.x] * v[f.y] END AS result,
           CASE WHEN w.a = f.name THEN result ELSE v[w.a] END AS a,
           CASE WHEN w.b = f.name THEN result ELSE v[w.b] END AS b
    FROM parsed
    WHERE formula IS NULL OR (f.op <> '' AND map_contains(v, f.x) AND map_contains(v, f.y))
)
SELECT request_id, curr_pos, base_pos, app_id, result FROM evaluated
WHERE where_text IS NULL
   OR CASE w.op WHEN '=' THEN a = b WHEN '<' THEN a < b WHEN '>' THEN a > b END
"""


def request_expression_problems(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find requests with valid payloads that return no rows due to an invalid formula or filter."""
    return _read_request_batch(spark, tables_dir).unusable_expressions()


REQUEST_EXPRESSION_PROBLEMS_SQL = f"""{_CHECKED_REQUESTS}
SELECT request_id,
       CASE WHEN f.op = '' OR f.x NOT IN known OR f.y NOT IN known THEN 'bad_formula'
            WHEN w.op = '' OR NOT list_has_all(known || [f.name], [w.a, w.b]) THEN 'bad_filter'
       END AS problem, formula, where_text
FROM (
    SELECT *, names || ['base_' || name FOR name IN names] AS known, {_EXPRESSION_PARTS}
    FROM checked WHERE status = 'ok'
) WHERE problem IS NOT NULL
"""


def baseline_chains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trace each payload's lineage through its comparison baselines to the root payload."""
    payloads_df = read_table(spark, tables_dir, "snapshot_payloads")
    return resolve_baseline_lineage(
        payloads_df, read_table(spark, tables_dir, "compare_requests")
    )


BASELINE_CHAINS_SQL = """
WITH RECURSIVE parents AS (
    SELECT payload_id, parent_id FROM snapshot_payloads LEFT JOIN (
        SELECT curr_payload_id AS payload_id,
               first(base_payload_id ORDER BY submitted_at, request_id) AS parent_id
        FROM compare_requests
        WHERE curr_payload_id <> base_payload_id
          AND base_payload_id IN (SELECT payload_id FROM snapshot_payloads)
        GROUP BY curr_payload_id
    ) USING (payload_id)
),
reached AS (
    SELECT payload_id, payload_id AS root_id, CAST(0 AS BIGINT) AS depth
    FROM parents WHERE parent_id IS NULL
    UNION ALL
    SELECT p.payload_id, root_id, depth + 1
    FROM parents p JOIN reached r ON p.parent_id = r.payload_id
)
SELECT * FROM parents LEFT JOIN reached USING (payload_id)
"""


def _read_request_batch(spark: SparkSession, tables_dir: str) -> RequestBatch:
    payloads_df = ensure_parallelism(read_table(spark, tables_dir, "snapshot_payloads"))
    return RequestBatch(read_table(spark, tables_dir, "compare_requests"), payloads_df)
