-- Weekly active, new and returning users per feature.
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
numbered AS (SELECT *, row_number() OVER (PARTITION BY user_id, feature ORDER BY week_start) AS week_number FROM weekly)
SELECT feature, week_start, CAST(count(*) AS BIGINT) AS active_users, CAST(sum(uses_this_week) AS BIGINT) AS uses,
       CAST(count(*) FILTER (WHERE week_number = 1) AS BIGINT) AS new_users,
       CAST(count(*) - count(*) FILTER (WHERE week_number = 1) AS BIGINT) AS returning_users
FROM numbered GROUP BY feature, week_start
