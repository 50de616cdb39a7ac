"""Reference SQL (DuckDB dialect) stating what the jobs return, for tests.

Each constant is a whole query over the snapshot tables and ``change_feed``
registered as views under their names. They share the common table expressions
below, which restate the decoding and current-table rules in plain SQL.
"""

from __future__ import annotations

# Allowed records with the main image (before for deletes, else after).
_ALLOWED = """
allowed AS (
  SELECT seq, op, struct_extract(source, 'db') AS db, struct_extract(source, 'table') AS tbl,
         before, after, arrived_at, struct_extract(source, 'ts_ms') AS commit_ms
  FROM change_feed
  WHERE struct_extract(source, 'db') = 'shop'
    AND struct_extract(source, 'table') IN ('customer_tab', 'order_tab', 'customer_preference_tab')
)"""


def _problem(image: str) -> str:
    """SQL CASE giving why ``image`` is not a valid row of ``tbl`` (null if valid)."""

    def t(field: str) -> str:
        return f"json_type({image}, '$.{field}')"

    def check(fields: dict[str, str]) -> str:
        missing = " OR ".join(f"{t(f)} IS NULL" for f in fields)
        nulls = " OR ".join(f"{t(f)} = 'NULL'" for f in fields)
        wrong = []
        for f, kind in fields.items():
            if kind == "string":
                wrong.append(f"{t(f)} <> 'VARCHAR'")
            else:
                lo, hi = (-(2**63), 2**63 - 1) if kind == "long" else (-(2**31), 2**31 - 1)
                wrong.append(f"{t(f)} NOT IN ('BIGINT', 'UBIGINT') OR json_extract({image}, '$.{f}')::HUGEINT "
                             f"NOT BETWEEN {lo} AND {hi}")
        return (f"CASE WHEN {missing} THEN 'missing' WHEN {nulls} THEN 'null' "
                f"WHEN {' OR '.join(wrong)} THEN 'type' END")

    customer = check({"id": "long", "first_name": "string", "last_name": "string"})
    order = check({"id": "long", "customer_id": "long", "order_time": "long", "create_time": "long"})
    pref = check({"customer_id": "long", "frequency": "int"})
    return (
        f"CASE WHEN {image} IS NULL OR NOT json_valid({image}) OR json_type({image}) <> 'OBJECT' THEN 'malformed' "
        f"WHEN tbl = 'customer_tab' THEN {customer} "
        f"WHEN tbl = 'order_tab' THEN {order} "
        f"ELSE {pref} END"
    )


_CHECKED = f"""
checked AS (
  SELECT *, CASE WHEN op = 'd' THEN b_problem ELSE a_problem END AS reason
  FROM (SELECT *, {_problem('after')} AS a_problem, {_problem('before')} AS b_problem FROM allowed)
)"""


def _field(image: str, ok: str, field: str, kind: str, tables: tuple[str, ...]) -> str:
    in_tables = ", ".join(f"'{x}'" for x in tables)
    value = (f"json_extract_string({image}, '$.{field}')" if kind == "string"
             else f"CAST(json_extract({image}, '$.{field}') AS {'INTEGER' if kind == 'int' else 'BIGINT'})")
    return f"CASE WHEN {ok} IS NULL AND tbl IN ({in_tables}) THEN {value} END"


_O, _C, _P = "order_tab", "customer_tab", "customer_preference_tab"
_DECODED = f"""
decoded_all AS (
  SELECT seq, tbl, op,
         CASE WHEN tbl = '{_P}' THEN CAST(json_extract(CASE WHEN op = 'd' THEN before ELSE after END, '$.customer_id') AS BIGINT)
              ELSE CAST(json_extract(CASE WHEN op = 'd' THEN before ELSE after END, '$.id') AS BIGINT) END AS key,
         op IN ('c', 'r') AS is_create, commit_ms,
         {_field('after', 'a_problem', 'id', 'long', (_C, _O))} AS a_id,
         {_field('after', 'a_problem', 'first_name', 'string', (_C,))} AS a_first_name,
         {_field('after', 'a_problem', 'last_name', 'string', (_C,))} AS a_last_name,
         {_field('after', 'a_problem', 'customer_id', 'long', (_O, _P))} AS a_customer_id,
         {_field('after', 'a_problem', 'order_time', 'long', (_O,))} AS a_order_time,
         {_field('after', 'a_problem', 'create_time', 'long', (_O,))} AS a_create_time,
         {_field('after', 'a_problem', 'frequency', 'int', (_P,))} AS a_frequency,
         {_field('before', 'b_problem', 'id', 'long', (_C, _O))} AS b_id,
         {_field('before', 'b_problem', 'customer_id', 'long', (_O, _P))} AS b_customer_id,
         {_field('before', 'b_problem', 'order_time', 'long', (_O,))} AS b_order_time,
         {_field('before', 'b_problem', 'frequency', 'int', (_P,))} AS b_frequency
  FROM checked WHERE reason IS NULL
),
decoded AS (SELECT DISTINCT * FROM decoded_all)"""

# Current tables: the snapshot at seq 0 plus every valid change; highest seq wins.
_CURRENT = f"""
cust_versions AS (
  SELECT id, first_name, last_name, 0::BIGINT AS seq, NULL::BIGINT AS commit_ms, false AS deleted FROM {_C}
  UNION ALL
  SELECT key, a_first_name, a_last_name, seq, commit_ms, op = 'd' FROM decoded WHERE tbl = '{_C}'
),
order_versions AS (
  SELECT id, customer_id, order_time, create_time, 0::BIGINT AS seq, NULL::BIGINT AS commit_ms, false AS deleted
  FROM {_O}
  UNION ALL
  SELECT key, a_customer_id, a_order_time, a_create_time, seq, commit_ms, op = 'd' FROM decoded WHERE tbl = '{_O}'
),
pref_versions AS (
  SELECT customer_id, frequency, 0::BIGINT AS seq, NULL::BIGINT AS commit_ms, false AS deleted
  FROM {_P}
  UNION ALL
  SELECT key, a_frequency, seq, commit_ms, op = 'd' FROM decoded WHERE tbl = '{_P}'
),
cur_c AS (SELECT * FROM cust_versions QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1),
cur_o AS (SELECT * FROM order_versions QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1),
cur_p AS (SELECT * FROM pref_versions QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY seq DESC) = 1),
live_c AS (SELECT id, first_name, last_name FROM cur_c WHERE NOT deleted),
live_o AS (SELECT id, customer_id, order_time, create_time FROM cur_o WHERE NOT deleted),
live_p AS (SELECT customer_id, frequency FROM cur_p WHERE NOT deleted)"""

_WITH_CURRENT = f"WITH {_ALLOWED},{_CHECKED},{_DECODED},{_CURRENT}"


def _view(c: str, o: str, p: str) -> str:
    """The relational reorder view over customer, order and preference relations."""
    return f"""
SELECT CAST(c.id AS BIGINT) AS customer_id, c.first_name, c.last_name,
       CAST(coalesce(s.n, 0) AS INTEGER) AS order_count,
       CAST(coalesce(s.last, 0) AS BIGINT) AS last_order_time,
       CAST(CASE WHEN s.n IS NOT NULL AND coalesce(p.frequency, 0) <> 0
                 THEN s.last + CAST(p.frequency AS BIGINT) * 86400000 ELSE 0 END AS BIGINT) AS expected_next_order_time
FROM {c} c
LEFT JOIN (SELECT customer_id, count(*) AS n, max(order_time) AS last FROM {o} GROUP BY customer_id) s
  ON c.id = s.customer_id
LEFT JOIN {p} p ON c.id = p.customer_id"""


# The accumulating view over snapshot reads plus valid feed changes, deletes ignored.
_ACCUMULATING = f"""
hist AS (
  SELECT 0::BIGINT AS seq, '{_C}' AS tbl, 'r' AS op, id AS key, true AS is_create, first_name AS a_first_name,
         last_name AS a_last_name, NULL::BIGINT AS a_customer_id, NULL::BIGINT AS a_order_time,
         NULL::INTEGER AS a_frequency FROM {_C}
  UNION ALL
  SELECT 0, '{_O}', 'r', id, true, NULL, NULL, customer_id, order_time, NULL FROM {_O}
  UNION ALL
  SELECT 0, '{_P}', 'r', customer_id, true, NULL, NULL, customer_id, NULL, frequency FROM {_P}
  UNION ALL
  SELECT seq, tbl, op, key, is_create, a_first_name, a_last_name, a_customer_id, a_order_time, a_frequency
  FROM decoded WHERE op <> 'd'
),
acc_names AS (
  SELECT key AS customer_id, arg_max(a_first_name, seq) AS first_name, arg_max(a_last_name, seq) AS last_name
  FROM hist WHERE tbl = '{_C}' GROUP BY key
),
acc_metrics AS (
  SELECT a_customer_id AS customer_id,
         count(*) FILTER (WHERE tbl = '{_O}' AND is_create) AS n,
         greatest(coalesce(max(a_order_time), 0), 0) AS last,
         coalesce(arg_max(a_frequency, seq) FILTER (WHERE tbl = '{_P}'), 0) AS freq
  FROM hist WHERE tbl IN ('{_O}', '{_P}') GROUP BY a_customer_id
),
accumulating AS (
  SELECT CAST(coalesce(n.customer_id, m.customer_id) AS BIGINT) AS customer_id,
         coalesce(n.first_name, '') AS first_name, coalesce(n.last_name, '') AS last_name,
         CAST(coalesce(m.n, 0) AS INTEGER) AS order_count, CAST(coalesce(m.last, 0) AS BIGINT) AS last_order_time,
         CAST(CASE WHEN coalesce(m.freq, 0) > 0 AND coalesce(m.last, 0) > 0
                   THEN m.last + CAST(m.freq AS BIGINT) * 86400000 ELSE 0 END AS BIGINT) AS expected_next_order_time
  FROM acc_names n FULL JOIN acc_metrics m ON n.customer_id = m.customer_id
)"""

CDC_ALLOW_LIST = f"WITH {_ALLOWED} SELECT seq, op, db, tbl, before, after, arrived_at FROM allowed"

CDC_DECODE = f"""WITH {_ALLOWED},{_CHECKED},{_DECODED}
SELECT seq, tbl, op, key, is_create, commit_ms, a_id, a_first_name, a_last_name, a_customer_id, a_order_time,
       a_create_time, a_frequency, b_id, b_customer_id, b_order_time, b_frequency FROM decoded"""

CDC_INVALID = f"""WITH {_ALLOWED},{_CHECKED}
SELECT DISTINCT seq, tbl, op, reason, CASE WHEN op = 'd' THEN before ELSE after END AS record
FROM checked WHERE reason IS NOT NULL AND seq NOT IN (SELECT seq FROM checked WHERE reason IS NULL)"""

CDC_DEDUPE = """
SELECT seq, arg_min(op, arrived_at) FILTER (WHERE op IS NOT NULL) AS op,
       arg_min(struct_extract(source, 'db'), arrived_at) AS db,
       arg_min(struct_extract(source, 'table'), arrived_at) AS tbl,
       arg_min(before, arrived_at) FILTER (WHERE before IS NOT NULL) AS before,
       arg_min(after, arrived_at) FILTER (WHERE after IS NOT NULL) AS after,
       arg_min(struct_extract(source, 'ts_ms'), arrived_at) AS commit_ms, min(arrived_at) AS first_arrived_at,
       CAST(count(*) AS INTEGER) AS deliveries
FROM change_feed GROUP BY seq"""

CURRENT_CUSTOMERS = f"{_WITH_CURRENT} SELECT * FROM live_c"
CURRENT_ORDERS = f"{_WITH_CURRENT} SELECT * FROM live_o"
CURRENT_PREFERENCES = f"{_WITH_CURRENT} SELECT * FROM live_p"

REORDER_VIEW_SNAPSHOT = _view(_C, _O, _P)
REORDER_VIEW_RELATIONAL = f"{_WITH_CURRENT} {_view('live_c', 'live_o', 'live_p')}"
REORDER_VIEW_ACCUMULATING = f"WITH {_ALLOWED},{_CHECKED},{_DECODED},{_ACCUMULATING} SELECT * FROM accumulating"

VIEW_AS_OF = REORDER_VIEW_RELATIONAL.replace(
    "FROM checked WHERE reason IS NULL", "FROM checked WHERE reason IS NULL AND commit_ms < 1751328000000")

RECONCILE_SUMMARY = f"""WITH {_ALLOWED},{_CHECKED},{_DECODED},{_CURRENT},{_ACCUMULATING},
expected AS ({_view('live_c', 'live_o', 'live_p')}),
found AS (
  SELECT e.customer_id,
         CASE WHEN a.customer_id IS NULL THEN 'not found'
              WHEN e.first_name IS DISTINCT FROM a.first_name THEN 'first_name'
              WHEN e.last_name IS DISTINCT FROM a.last_name THEN 'last_name'
              WHEN e.order_count IS DISTINCT FROM a.order_count THEN 'order_count'
              WHEN e.last_order_time IS DISTINCT FROM a.last_order_time THEN 'last_order_time'
              WHEN e.expected_next_order_time IS DISTINCT FROM a.expected_next_order_time
                THEN 'expected_next_order_time' END AS col
  FROM expected e LEFT JOIN accumulating a ON e.customer_id = a.customer_id
)
SELECT count(*)::BIGINT AS compared, count(col)::BIGINT AS mismatches,
       count(*) FILTER (WHERE col = 'not found')::BIGINT AS not_found,
       (count(col) - count(*) FILTER (WHERE col = 'not found'))::BIGINT AS differing
FROM found"""

REORDER_RUNNING_METRICS = f"""WITH {_ALLOWED},{_CHECKED},{_DECODED},{_ACCUMULATING},
ev AS (
  SELECT seq, a_customer_id AS customer_id, CASE WHEN tbl = '{_O}' AND is_create THEN 1 ELSE 0 END AS c,
         CASE WHEN tbl = '{_O}' THEN a_order_time END AS t, CASE WHEN tbl = '{_P}' THEN a_frequency END AS f
  FROM hist WHERE tbl IN ('{_O}', '{_P}')
),
run AS (
  SELECT seq, customer_id,
         sum(c) OVER w AS n, max(t) OVER w AS mt, last_value(f IGNORE NULLS) OVER w AS lf
  FROM ev WINDOW w AS (PARTITION BY customer_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT seq, CAST(customer_id AS BIGINT) AS customer_id, CAST(n AS INTEGER) AS order_count,
       CAST(greatest(coalesce(mt, 0), 0) AS BIGINT) AS last_order_time, CAST(coalesce(lf, 0) AS INTEGER) AS frequency,
       CAST(CASE WHEN coalesce(lf, 0) > 0 AND greatest(coalesce(mt, 0), 0) > 0
                 THEN greatest(coalesce(mt, 0), 0) + CAST(lf AS BIGINT) * 86400000 ELSE 0 END AS BIGINT)
         AS expected_next_order_time
FROM run WHERE seq > 0"""

FEED_DAILY_COUNTS = """
SELECT CAST(make_timestamp(struct_extract(source, 'ts_ms') * 1000) AS DATE) AS day,
       struct_extract(source, 'db') AS db, struct_extract(source, 'table') AS tbl, op,
       count(*)::BIGINT AS records, count(DISTINCT seq)::BIGINT AS changes
FROM change_feed GROUP BY ALL"""

DUPLICATE_DELIVERIES = """
SELECT seq, CAST(count(*) AS INTEGER) AS deliveries, min(arrived_at) AS first_arrived_at,
       max(arrived_at) AS last_arrived_at, min(arrived_at) = max(arrived_at) AS same_arrival
FROM change_feed GROUP BY seq HAVING count(*) >= 2"""

LATE_RECORDS = """
WITH d AS (SELECT seq, any_value(struct_extract(source, 'table')) AS tbl, min(arrived_at) AS first_arrived_at
           FROM change_feed GROUP BY seq),
s AS (SELECT *, min(first_arrived_at) OVER (ORDER BY seq DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
              AS later FROM d)
SELECT seq, tbl, first_arrived_at,
       CAST(floor((epoch_us(first_arrived_at) - epoch_us(later)) / 1000) AS BIGINT) AS lateness_ms
FROM s WHERE later < first_arrived_at"""

ORDER_FREQUENCY = f"""{_WITH_CURRENT}
SELECT CAST(customer_id AS BIGINT) AS customer_id,
       CAST(floor((max(floor(order_time / 86400000)) - min(floor(order_time / 86400000))) / count(*)) AS INTEGER)
         AS frequency
FROM live_o GROUP BY customer_id"""

BUSIEST_CUSTOMERS = f"""WITH {_ALLOWED},{_CHECKED},{_DECODED},
r AS (SELECT CASE WHEN tbl = '{_C}' THEN key ELSE coalesce(a_customer_id, b_customer_id) END AS customer_id
      FROM decoded),
c AS (SELECT customer_id, count(*)::BIGINT AS changes FROM r GROUP BY customer_id)
SELECT CAST(row_number() OVER (ORDER BY changes DESC, customer_id) AS INTEGER) AS rank, customer_id, changes
FROM c ORDER BY changes DESC, customer_id LIMIT 10"""

VIEW_DELTA = f"""{_WITH_CURRENT},
old AS ({_view(_C, _O, _P)}),
new AS ({_view('live_c', 'live_o', 'live_p')})
SELECT coalesce(n.customer_id, o.customer_id) AS customer_id,
       CASE WHEN n.customer_id IS NULL THEN 'delete' WHEN o.customer_id IS NULL THEN 'insert' ELSE 'update' END
         AS change,
       n.first_name, n.last_name, n.order_count, n.last_order_time, n.expected_next_order_time
FROM old o FULL JOIN new n ON o.customer_id = n.customer_id
WHERE n.customer_id IS NULL OR o.customer_id IS NULL
   OR (o.first_name, o.last_name, o.order_count, o.last_order_time, o.expected_next_order_time)
      IS DISTINCT FROM (n.first_name, n.last_name, n.order_count, n.last_order_time, n.expected_next_order_time)"""

CUSTOMER_NAME_HISTORY = f"""{_WITH_CURRENT},
v AS (SELECT id, seq, first_name, last_name, commit_ms AS valid_from, deleted,
             lead(commit_ms) OVER (PARTITION BY id ORDER BY seq) AS valid_to FROM cust_versions)
SELECT id, seq, first_name, last_name, valid_from, valid_to, valid_to IS NULL AS is_current
FROM v WHERE NOT deleted"""

DAILY_VIEW_TOTALS = f"""{_WITH_CURRENT},
days AS (SELECT CAST(d AS DATE) AS day,
                epoch_ms(CAST(d AS TIMESTAMP) + INTERVAL 1 DAY) AS day_end
         FROM range(DATE '2025-01-01', DATE '2026-01-01', INTERVAL 1 DAY) t(d)),
vc AS (SELECT d.day, v.* FROM days d JOIN cust_versions v ON coalesce(v.commit_ms, -1) < d.day_end
       QUALIFY row_number() OVER (PARTITION BY d.day, v.id ORDER BY v.seq DESC) = 1),
vo AS (SELECT d.day, v.* FROM days d JOIN order_versions v ON coalesce(v.commit_ms, -1) < d.day_end
       QUALIFY row_number() OVER (PARTITION BY d.day, v.id ORDER BY v.seq DESC) = 1),
vp AS (SELECT d.day, v.* FROM days d JOIN pref_versions v ON coalesce(v.commit_ms, -1) < d.day_end
       QUALIFY row_number() OVER (PARTITION BY d.day, v.customer_id ORDER BY v.seq DESC) = 1),
s AS (SELECT day, customer_id, count(*) AS n FROM vo WHERE NOT deleted GROUP BY ALL),
per AS (
  SELECT c.day, coalesce(s.n, 0) AS n, coalesce(p.frequency, 0) AS f
  FROM vc c LEFT JOIN s ON c.day = s.day AND c.id = s.customer_id
  LEFT JOIN (SELECT * FROM vp WHERE NOT deleted) p ON c.day = p.day AND c.id = p.customer_id
  WHERE NOT c.deleted
)
SELECT d.day, count(per.day)::BIGINT AS customers, coalesce(sum(per.n), 0)::BIGINT AS orders,
       count(*) FILTER (WHERE per.n > 0 AND per.f <> 0)::BIGINT AS with_forecast,
       count(*) FILTER (WHERE per.n = 0)::BIGINT AS without_orders
FROM days d LEFT JOIN per ON d.day = per.day GROUP BY d.day"""

ORACLES: dict[str, str] = {
    "cdc_allow_list": CDC_ALLOW_LIST,
    "cdc_decode": CDC_DECODE,
    "cdc_invalid": CDC_INVALID,
    "cdc_dedupe": CDC_DEDUPE,
    "current_customers": CURRENT_CUSTOMERS,
    "current_orders": CURRENT_ORDERS,
    "current_preferences": CURRENT_PREFERENCES,
    "reorder_view_snapshot": REORDER_VIEW_SNAPSHOT,
    "reorder_view_relational": REORDER_VIEW_RELATIONAL,
    "reorder_view_accumulating": REORDER_VIEW_ACCUMULATING,
    "reorder_running_metrics": REORDER_RUNNING_METRICS,
    "view_as_of": VIEW_AS_OF,
    "reconcile_summary": RECONCILE_SUMMARY,
    "feed_daily_counts": FEED_DAILY_COUNTS,
    "duplicate_deliveries": DUPLICATE_DELIVERIES,
    "late_records": LATE_RECORDS,
    "order_frequency": ORDER_FREQUENCY,
    "busiest_customers": BUSIEST_CUSTOMERS,
    "view_delta": VIEW_DELTA,
    "customer_name_history": CUSTOMER_NAME_HISTORY,
    "daily_view_totals": DAILY_VIEW_TOTALS,
}
