-- Daily over weekly active users per feature and week.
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
per_day AS (SELECT feature, week_start, event_date, count(DISTINCT user_id) AS dau FROM uses GROUP BY 1, 2, 3),
per_week AS (SELECT feature, week_start, count(DISTINCT user_id) AS wau FROM uses GROUP BY 1, 2)
SELECT w.feature, w.week_start, CAST(w.wau AS BIGINT) AS weekly_users,
       round(sum(d.dau) / 7.0, 2) AS avg_daily_users,
       CAST(round(100.0 * sum(d.dau) / (w.wau * 7), 1) AS DOUBLE) AS stickiness_pct
FROM per_week w JOIN per_day d ON d.feature = w.feature AND d.week_start = w.week_start
GROUP BY w.feature, w.week_start, w.wau
