-- Busiest day or days of each pair.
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
daily AS (
  SELECT user_id, feature, event_date, CAST(count(*) AS BIGINT) AS daily_uses
  FROM uses GROUP BY user_id, feature, event_date
)
SELECT user_id, feature, event_date, daily_uses,
       CAST(count(*) OVER (PARTITION BY user_id, feature) AS BIGINT) AS peak_days
FROM daily d
WHERE daily_uses = (SELECT max(daily_uses) FROM daily x WHERE x.user_id = d.user_id AND x.feature = d.feature)
