-- Earliest event time of each pair.
WITH valid AS (
  SELECT user_id, feature, event_type, try_strptime(trim(event_time, ' ' || chr(9)), '%Y-%m-%d %H:%M:%S') AS event_time
  FROM feature_events
  WHERE user_id IS NOT NULL AND feature IS NOT NULL AND (event_time IS NOT NULL AND regexp_full_match(trim(event_time, ' ' || chr(9)), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime(trim(event_time, ' ' || chr(9)), '%Y-%m-%d %H:%M:%S') IS NOT NULL)
)
SELECT user_id, feature, CAST(min(event_time) AS DATE) AS first_use_date, min(event_time) AS first_use_time
FROM valid GROUP BY user_id, feature
