-- Weekly continuity of each pair.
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
gaps AS (
  SELECT *, CAST((week_start - lag(week_start) OVER (PARTITION BY user_id, feature ORDER BY week_start)) / 7 - 1 AS BIGINT) AS gap
  FROM weekly
)
SELECT user_id, feature, CAST(count(*) AS BIGINT) AS active_weeks,
       CAST((max(week_start) - min(week_start)) / 7 + 1 AS BIGINT) AS spanned_weeks,
       CAST((max(week_start) - min(week_start)) / 7 + 1 - count(*) AS BIGINT) AS gap_weeks,
       CAST(coalesce(max(gap), 0) AS BIGINT) AS longest_gap_weeks
FROM gaps GROUP BY user_id, feature
