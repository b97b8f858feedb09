-- Weekly retention by first-use cohort per feature.
WITH valid AS (
  SELECT user_id, feature, event_type, try_strptime(trim(event_time, ' ' || chr(9)), '%Y-%m-%d %H:%M:%S') AS event_time
  FROM feature_events
  WHERE user_id IS NOT NULL AND feature IS NOT NULL AND (event_time IS NOT NULL AND regexp_full_match(trim(event_time, ' ' || chr(9)), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime(trim(event_time, ' ' || chr(9)), '%Y-%m-%d %H:%M:%S') IS NOT NULL)
),
uses AS (
  SELECT user_id, feature, CAST(event_time AS DATE) AS event_date,
         CAST(date_trunc('week', CAST(event_time AS DATE)) AS DATE) AS week_start, event_time
  FROM valid
),
weekly AS (
  SELECT user_id, feature, week_start, CAST(count(*) AS BIGINT) AS uses_this_week
  FROM uses GROUP BY user_id, feature, week_start
),
cohorts AS (SELECT user_id, feature, min(week_start) AS cohort_week FROM weekly GROUP BY user_id, feature),
sizes AS (SELECT feature, cohort_week, count(*) AS cohort_pairs FROM cohorts GROUP BY feature, cohort_week),
last_week AS (SELECT CAST(date_trunc('week', max(event_date)) AS DATE) AS lw FROM uses),
spine AS (
  SELECT s.feature, s.cohort_week, s.cohort_pairs, g.k AS weeks_since
  FROM sizes s, last_week l, LATERAL (SELECT unnest(generate_series(0, CAST((l.lw - s.cohort_week) / 7 AS BIGINT))) AS k) g
),
active AS (
  SELECT c.feature, c.cohort_week, CAST((w.week_start - c.cohort_week) / 7 AS BIGINT) AS weeks_since, count(*) AS n
  FROM weekly w JOIN cohorts c ON c.user_id = w.user_id AND c.feature = w.feature
  GROUP BY 1, 2, 3
)
SELECT s.feature, s.cohort_week, CAST(s.weeks_since AS BIGINT) AS weeks_since, CAST(s.cohort_pairs AS BIGINT) AS cohort_pairs,
       CAST(coalesce(a.n, 0) AS BIGINT) AS active_pairs,
       CAST(round(100.0 * coalesce(a.n, 0) / s.cohort_pairs, 1) AS DOUBLE) AS retention_pct
FROM spine s LEFT JOIN active a ON a.feature = s.feature AND a.cohort_week = s.cohort_week AND a.weeks_since = s.weeks_since
