-- Calendar-true weekly series with empty weeks as zero.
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
spans AS (SELECT user_id, feature, min(week_start) AS lo, max(week_start) AS hi FROM weekly GROUP BY user_id, feature),
spine AS (
  SELECT s.user_id, s.feature, CAST(g.ws AS DATE) AS week_start
  FROM spans s, LATERAL (SELECT unnest(generate_series(CAST(s.lo AS TIMESTAMP), CAST(s.hi AS TIMESTAMP), INTERVAL 7 DAY)) AS ws) g
),
filled AS (
  SELECT s.user_id, s.feature, s.week_start, CAST(coalesce(w.uses_this_week, 0) AS BIGINT) AS uses_this_week
  FROM spine s LEFT JOIN weekly w ON w.user_id = s.user_id AND w.feature = s.feature AND w.week_start = s.week_start
),
lagged AS (
  SELECT *, lag(uses_this_week) OVER win AS prev_raw,
         sum(uses_this_week) OVER (win ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_uses
  FROM filled WINDOW win AS (PARTITION BY user_id, feature ORDER BY week_start)
)
SELECT user_id, feature, week_start, uses_this_week, CAST(cumulative_uses AS BIGINT) AS cumulative_uses,
       CAST(coalesce(prev_raw, 0) AS BIGINT) AS prev_week_uses, CAST(uses_this_week - coalesce(prev_raw, 0) AS BIGINT) AS wow_delta,
       CASE WHEN prev_raw IS NULL THEN 'new' WHEN uses_this_week > prev_raw THEN 'increasing'
            WHEN uses_this_week < prev_raw THEN 'decreasing' ELSE 'flat' END AS usage_trend
FROM lagged
