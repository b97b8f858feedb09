-- This calendar week against the last, per pair.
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
bounds AS (SELECT d, CAST(date_trunc('week', d) AS DATE) AS monday FROM as_of),
per_pair AS (
  SELECT user_id, feature,
         count(*) FILTER (WHERE event_date >= (SELECT monday FROM bounds)) AS this_week_uses,
         count(*) FILTER (WHERE event_date >= (SELECT monday FROM bounds) - 7 AND event_date < (SELECT monday FROM bounds)) AS last_week_uses,
         min(event_date) AS first_date
  FROM uses GROUP BY user_id, feature
)
SELECT user_id, feature, CAST(this_week_uses AS BIGINT) AS this_week_uses, CAST(last_week_uses AS BIGINT) AS last_week_uses,
       CAST(this_week_uses - last_week_uses AS BIGINT) AS wow_delta,
       CASE WHEN first_date >= (SELECT monday FROM bounds) THEN 'new'
            WHEN this_week_uses > last_week_uses THEN 'increasing'
            WHEN this_week_uses < last_week_uses THEN 'decreasing' ELSE 'flat' END AS usage_trend
FROM per_pair WHERE this_week_uses + last_week_uses > 0
