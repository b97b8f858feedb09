-- Active weeks followed by a skipped calendar week.
WITH valid AS (
  SELECT user_id, feature, event_type, try_strptime(trim(event_time, ' ' || chr(9)), '%Y-%m-%d %H:%M:%S') AS event_time
  FROM feature_events
  WHERE user_id IS NOT NULL AND feature IS NOT NULL AND (event_time IS NOT NULL AND regexp_full_match(trim(event_time, ' ' || chr(9)), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime(trim(event_time, ' ' || chr(9)), '%Y-%m-%d %H:%M:%S') IS NOT NULL)
),
as_of AS (SELECT max(CAST(event_time AS DATE)) AS d FROM valid),
valid_asof AS (SELECT * FROM valid WHERE CAST(event_time AS DATE) <= (SELECT d FROM as_of)),
uses AS (
  SELECT user_id, feature, CAST(event_time AS DATE) AS event_date,
         CAST(date_trunc('week', CAST(event_time AS DATE)) AS DATE) AS week_start, event_time
  FROM valid_asof
),
weekly AS (
  SELECT user_id, feature, week_start, CAST(count(*) AS BIGINT) AS uses_this_week
  FROM uses GROUP BY user_id, feature, week_start
)
SELECT w.user_id, w.feature, w.week_start, w.uses_this_week,
       (SELECT min(x.week_start) FROM weekly x WHERE x.user_id = w.user_id AND x.feature = w.feature AND x.week_start > w.week_start) AS next_active_week
FROM weekly w
WHERE NOT EXISTS (SELECT 1 FROM weekly x WHERE x.user_id = w.user_id AND x.feature = w.feature AND x.week_start = w.week_start + 7)
  AND w.week_start + 13 <= (SELECT d FROM as_of)
