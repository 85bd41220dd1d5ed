"""Reference SQL (DuckDB dialect) for queries whose result plain SQL can state.

Each constant reads the tables as views named like the tables and computes the
same result as the Spark job of the same name with default parameters; the
test suite runs both and compares. Timestamps are compared in UTC.
"""

# Every event matched to each metric of its exact event type, with its quantity:
# 1 for COUNT; else a JSON number, or text that is wholly a decimal number,
# rounded half away from zero to 6 places; anything else 0.
METERED_EVENTS_SQL = """
WITH m AS (SELECT * FROM metric_catalog),
e AS (
  SELECT u.transaction_id, u.customer_id, u.event_type, u."timestamp", u.properties, m.code AS metric,
         m.aggregation, m.property, m.unit
  FROM usage_events u JOIN m ON u.event_type = m.event_type
)
SELECT transaction_id, customer_id, event_type, "timestamp", properties, metric, aggregation, unit,
  CASE WHEN aggregation = 'COUNT' THEN CAST(1 AS DECIMAL(24,6))
       ELSE COALESCE(TRY_CAST(ROUND(
         CASE WHEN json_type(properties, '$."' || property || '"') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                THEN TRY_CAST(CAST(json_extract(properties, '$."' || property || '"') AS VARCHAR) AS DECIMAL(38,18))
              WHEN json_type(properties, '$."' || property || '"') = 'VARCHAR'
                   AND regexp_full_match(json_extract_string(properties, '$."' || property || '"'),
                                         '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
                THEN TRY_CAST(json_extract_string(properties, '$."' || property || '"') AS DECIMAL(38,18))
         END, 6) AS DECIMAL(24,6)), CAST(0 AS DECIMAL(24,6)))
  END AS quantity
FROM e
"""

# COUNT of api_calls per customer over November 2026 (closed), 0 without events.
USAGE_COUNT_SQL = """
SELECT c.customer_id, 'api_calls' AS metric, COUNT(u.transaction_id) AS value
FROM (SELECT DISTINCT customer_id FROM usage_events) c
LEFT JOIN usage_events u ON u.customer_id = c.customer_id AND u.event_type = 'api_request'
  AND u."timestamp" BETWEEN TIMESTAMPTZ '2026-11-01 00:00:00+00' AND TIMESTAMPTZ '2026-11-30 23:59:59.999+00'
GROUP BY c.customer_id
"""

# Sum of bandwidth bytes per customer over November 2026, 0 without events.
USAGE_SUM_SQL = f"""
WITH q AS ({METERED_EVENTS_SQL})
SELECT c.customer_id, 'bandwidth' AS metric, CAST(COALESCE(SUM(q.quantity), 0) AS DECIMAL(24,6)) AS value
FROM (SELECT DISTINCT customer_id FROM usage_events) c
LEFT JOIN q ON q.customer_id = c.customer_id AND q.metric = 'bandwidth'
  AND q."timestamp" BETWEEN TIMESTAMPTZ '2026-11-01 00:00:00+00' AND TIMESTAMPTZ '2026-11-30 23:59:59.999+00'
GROUP BY c.customer_id
"""

# Peak stored GB per customer over November 2026, 0 without events.
USAGE_MAX_SQL = f"""
WITH q AS ({METERED_EVENTS_SQL})
SELECT c.customer_id, 'storage_peak' AS metric, CAST(COALESCE(MAX(q.quantity), 0) AS DECIMAL(24,6)) AS value
FROM (SELECT DISTINCT customer_id FROM usage_events) c
LEFT JOIN q ON q.customer_id = c.customer_id AND q.metric = 'storage_peak'
  AND q."timestamp" BETWEEN TIMESTAMPTZ '2026-11-01 00:00:00+00' AND TIMESTAMPTZ '2026-11-30 23:59:59.999+00'
GROUP BY c.customer_id
"""

# Every metric per customer and UTC date.
DAILY_USAGE_SQL = f"""
WITH q AS ({METERED_EVENTS_SQL})
SELECT customer_id, metric, CAST(timezone('UTC', "timestamp") AS DATE) AS date,
       CAST(CASE WHEN any_value(aggregation) = 'MAX' THEN MAX(quantity) ELSE SUM(quantity) END AS DECIMAL(24,6)) AS value
FROM q GROUP BY 1, 2, 3
"""

# Every metric per customer, UTC date and hour.
HOURLY_USAGE_SQL = f"""
WITH q AS ({METERED_EVENTS_SQL})
SELECT customer_id, metric, CAST(timezone('UTC', "timestamp") AS DATE) AS date,
       CAST(hour(timezone('UTC', "timestamp")) AS INTEGER) AS hour,
       CAST(CASE WHEN any_value(aggregation) = 'MAX' THEN MAX(quantity) ELSE SUM(quantity) END AS DECIMAL(24,6)) AS value
FROM q GROUP BY 1, 2, 3, 4
"""

# Every catalog metric for each distinct billing period (closed bounds), 0 when idle.
USAGE_FOR_PERIODS_SQL = f"""
WITH q AS ({METERED_EVENTS_SQL}),
p AS (SELECT DISTINCT customer_id, period_start, period_end FROM billing_periods),
g AS (SELECT p.*, m.code AS metric, m.unit, m.aggregation FROM p CROSS JOIN metric_catalog m)
SELECT g.customer_id, g.period_start, g.period_end, g.metric, g.unit,
       CAST(COALESCE(CASE WHEN g.aggregation = 'MAX' THEN MAX(q.quantity) ELSE SUM(q.quantity) END, 0)
            AS DECIMAL(24,6)) AS value
FROM g LEFT JOIN q ON q.customer_id = g.customer_id AND q.metric = g.metric
  AND q."timestamp" BETWEEN g.period_start AND g.period_end
GROUP BY 1, 2, 3, 4, 5, g.aggregation
"""

# Event counts per customer and exact event type over November 2026, plus a total row.
USAGE_BY_EVENT_TYPE_SQL = """
WITH r AS (SELECT * FROM usage_events
           WHERE "timestamp" BETWEEN TIMESTAMPTZ '2026-11-01 00:00:00+00' AND TIMESTAMPTZ '2026-11-30 23:59:59.999+00')
SELECT customer_id, event_type, FALSE AS is_total, COUNT(*) AS events FROM r GROUP BY 1, 2
UNION ALL
SELECT customer_id, NULL, TRUE, COUNT(*) FROM r GROUP BY 1
"""

# One validity interval per provisioned key.
KEY_VALIDITY_SQL = """
WITH c AS (SELECT DISTINCT * FROM api_key_changes),
p AS (SELECT key_hash, arg_min(customer_id, changed_at) AS customer_id, arg_min(name, changed_at) AS name,
             arg_min(rate_limit, changed_at) AS rl, MIN(changed_at) AS valid_from
      FROM c WHERE action = 'provision' GROUP BY key_hash)
SELECT p.key_hash, p.customer_id, p.name, CAST(COALESCE(p.rl, 100) AS INTEGER) AS rate_limit, p.valid_from,
       (SELECT MIN(r.changed_at) FROM c r WHERE r.action = 'revoke' AND r.key_hash = p.key_hash
          AND r.changed_at >= p.valid_from) AS valid_to
FROM p
"""

# Ledger periods that got events ingested after they were billed.
LATE_USAGE_AFTER_BILLING_SQL = """
WITH l AS (SELECT idempotency_key, MIN(customer_id) AS customer_id, MIN(period_start) AS period_start,
                  MIN(period_end) AS period_end, MIN(billed_at) AS billed_at
           FROM invoice_ledger GROUP BY idempotency_key)
SELECT l.idempotency_key, l.customer_id, l.period_start, l.period_end, l.billed_at,
       COUNT(*) AS late_events, MAX(u.ingested_at) AS last_ingested_at
FROM l JOIN usage_events u ON u.customer_id = l.customer_id AND u."timestamp" BETWEEN l.period_start AND l.period_end
  AND u.ingested_at > l.billed_at
GROUP BY 1, 2, 3, 4, 5
"""

# Per distinct period: copies, inverted, overlapping distinct periods (pairwise), has events.
CHECK_BILLING_PERIODS_SQL = """
WITH d AS (SELECT customer_id, period_start, period_end, COUNT(*) AS copies FROM billing_periods GROUP BY 1, 2, 3)
SELECT a.customer_id, a.period_start, a.period_end, CAST(a.copies AS INTEGER) AS copies,
       a.period_end < a.period_start AS inverted,
       CAST((SELECT COUNT(*) FROM d b WHERE b.customer_id = a.customer_id
              AND NOT (b.period_start = a.period_start AND b.period_end = a.period_end)
              AND a.period_start <= a.period_end AND b.period_start <= b.period_end
              AND b.period_start <= a.period_end AND a.period_start <= b.period_end) AS INTEGER) AS overlaps,
       EXISTS (SELECT 1 FROM usage_events u WHERE u.customer_id = a.customer_id) AS has_events
FROM d a
"""


# Daily-value statistics over [2026-12-01, 2026-12-31) for every customer and metric.
VOLUME_BASELINE_SQL = f"""
WITH q AS ({METERED_EVENTS_SQL}),
d AS (SELECT customer_id, metric, CAST(timezone('UTC', "timestamp") AS DATE) AS date,
             CASE WHEN any_value(aggregation) = 'MAX' THEN MAX(quantity) ELSE SUM(quantity) END AS value
      FROM q WHERE "timestamp" >= TIMESTAMPTZ '2026-12-01 00:00:00+00' AND "timestamp" < TIMESTAMPTZ '2026-12-31 00:00:00+00'
      GROUP BY 1, 2, 3),
s AS (SELECT customer_id, metric, COUNT(*) AS n, SUM(value) AS total, MIN(value) AS lo, MAX(value) AS hi,
             stddev_samp(CAST(value AS DOUBLE)) AS sd FROM d GROUP BY 1, 2),
g AS (SELECT c.customer_id, m.code AS metric FROM (SELECT DISTINCT customer_id FROM usage_events) c
      CROSS JOIN metric_catalog m)
SELECT g.customer_id, g.metric,
       CASE WHEN COALESCE(s.n, 0) = 0 THEN 0.0 WHEN s.lo = s.hi THEN CAST(s.lo AS DOUBLE)
            ELSE CAST(s.total AS DOUBLE) / s.n END AS baseline_mean,
       CASE WHEN COALESCE(s.n, 0) < 2 OR s.lo = s.hi THEN 0.0 ELSE s.sd END AS baseline_stddev,
       CAST(COALESCE(s.n, 0) AS INTEGER) AS sample_count
FROM g LEFT JOIN s ON s.customer_id = g.customer_id AND s.metric = g.metric
"""

# The value of 2026-12-31 scored against VOLUME_BASELINE_SQL, threshold 3; statistics rounded
# by floor(x * 100 + 0.5) / 100 after grading.
ZSCORE_ANOMALIES_SQL = f"""
WITH q AS ({METERED_EVENTS_SQL}),
b AS ({VOLUME_BASELINE_SQL}),
lo AS (SELECT customer_id, metric, MIN(value) AS lo FROM (
         SELECT customer_id, metric, CAST(timezone('UTC', "timestamp") AS DATE) AS date,
                CASE WHEN any_value(aggregation) = 'MAX' THEN MAX(quantity) ELSE SUM(quantity) END AS value
         FROM q WHERE "timestamp" >= TIMESTAMPTZ '2026-12-01 00:00:00+00'
           AND "timestamp" < TIMESTAMPTZ '2026-12-31 00:00:00+00' GROUP BY 1, 2, 3) GROUP BY 1, 2),
c AS (SELECT customer_id, metric,
             CASE WHEN any_value(aggregation) = 'MAX' THEN MAX(quantity) ELSE SUM(quantity) END AS cur
      FROM q WHERE "timestamp" BETWEEN TIMESTAMPTZ '2026-12-31 00:00:00+00' AND TIMESTAMPTZ '2026-12-31 23:59:59.999+00'
      GROUP BY 1, 2),
z AS (SELECT b.*, COALESCE(c.cur, 0) AS cur,
             CASE WHEN b.sample_count = 0 THEN 0.0
                  WHEN b.baseline_stddev = 0 THEN
                    CASE WHEN COALESCE(c.cur, 0) = lo.lo THEN 0.0
                         WHEN COALESCE(c.cur, 0) > lo.lo THEN 'Infinity'::DOUBLE ELSE '-Infinity'::DOUBLE END
                  ELSE (CAST(COALESCE(c.cur, 0) AS DOUBLE) - b.baseline_mean) / b.baseline_stddev END AS z
      FROM b LEFT JOIN c ON c.customer_id = b.customer_id AND c.metric = b.metric
      LEFT JOIN lo ON lo.customer_id = b.customer_id AND lo.metric = b.metric)
SELECT z.customer_id, z.metric, TIMESTAMPTZ '2026-12-31 00:00:00+00' AS period_start,
       TIMESTAMPTZ '2026-12-31 23:59:59.999+00' AS period_end, CAST(z.cur AS DOUBLE) AS current_value,
       floor(z.baseline_mean * 100 + 0.5) / 100 AS baseline_mean,
       floor(z.baseline_stddev * 100 + 0.5) / 100 AS baseline_stddev, z.sample_count,
       CASE WHEN isinf(z.z) THEN z.z ELSE floor(z.z * 100 + 0.5) / 100 END AS z_score,
       abs(z.z) >= 3 AS is_anomaly,
       CASE WHEN abs(z.z) >= 3 THEN 'critical' WHEN abs(z.z) >= 1.98 THEN 'warning' ELSE 'normal' END AS severity,
       m.unit
FROM z JOIN metric_catalog m ON m.code = z.metric
"""

# api_calls per customer and endpoint text in November 2026, ranked largest first.
USAGE_BY_DIMENSION_SQL = f"""
WITH e AS (SELECT customer_id,
                  COALESCE(NULLIF(json_extract_string(properties, '$.endpoint'), ''), '(empty)') AS dimension_value
           FROM usage_events WHERE event_type = 'api_request'
             AND "timestamp" BETWEEN TIMESTAMPTZ '2026-11-01 00:00:00+00' AND TIMESTAMPTZ '2026-11-30 23:59:59.999+00'),
g AS (SELECT customer_id, dimension_value, CAST(COUNT(*) AS DECIMAL(24,6)) AS value FROM e GROUP BY 1, 2)
SELECT customer_id, dimension_value, value,
       CAST(SUM(value) OVER (PARTITION BY customer_id) AS DECIMAL(24,6)) AS total,
       CAST(row_number() OVER (PARTITION BY customer_id ORDER BY value DESC, dimension_value ASC) AS INTEGER) AS rank
FROM g
"""

# compute_time over all customers per UTC date and region text; '(empty)' without one.
USAGE_BY_REGION_SQL = f"""
WITH q AS ({METERED_EVENTS_SQL})
SELECT metric, CAST(timezone('UTC', "timestamp") AS DATE) AS date,
       COALESCE(NULLIF(json_extract_string(properties, '$.region'), ''), '(empty)') AS region,
       CAST(SUM(quantity) AS DECIMAL(24,6)) AS value
FROM q WHERE metric = 'compute_time' GROUP BY 1, 2, 3
"""

ORACLE_SQL: dict[str, str] = {
    "key_validity": KEY_VALIDITY_SQL,
    "late_usage_after_billing": LATE_USAGE_AFTER_BILLING_SQL,
    "check_billing_periods": CHECK_BILLING_PERIODS_SQL,
    "volume_baseline": VOLUME_BASELINE_SQL,
    "zscore_anomalies": ZSCORE_ANOMALIES_SQL,
}
