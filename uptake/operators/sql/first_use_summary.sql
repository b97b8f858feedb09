-- First and last use, lifetime uses, active days and span per pair.
WITH valid AS (
  SELECT user_id, feature, event_type, try_strptime(trim(event_time, ' ' || chr(9)), '%Y-%m-%d %H:%M:%S') AS event_time
  FROM feature_events
  WHERE user_id IS NOT NULL AND feature IS NOT NULL AND (event_time IS NOT NULL AND regexp_full_match(trim(event_time, ' ' || chr(9)), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime(trim(event_time, ' ' || chr(9)), '%Y-%m-%d %H:%M:%S') IS NOT NULL)
),
uses AS (
  SELECT user_id, feature, CAST(event_time AS DATE) AS event_date,
         CAST(date_trunc('week', CAST(event_time AS DATE)) AS DATE) AS week_start, event_time
  FROM valid
)
SELECT user_id, feature, min(event_date) AS first_use_date, CAST(count(*) AS BIGINT) AS total_lifetime_uses,
       CAST(count(DISTINCT event_date) AS BIGINT) AS active_days, max(event_date) AS last_use_date,
       CAST(max(event_date) - min(event_date) AS BIGINT) AS engagement_span_days
FROM uses GROUP BY user_id, feature
