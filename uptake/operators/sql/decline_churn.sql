-- Churn after two decreasing weeks versus other weeks, 30-day follow-up.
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
),
trends AS (
  SELECT *, CASE WHEN lag(uses_this_week) OVER win IS NULL THEN 'new'
                 WHEN uses_this_week > lag(uses_this_week) OVER win THEN 'increasing'
                 WHEN uses_this_week < lag(uses_this_week) OVER win THEN 'decreasing' ELSE 'flat' END AS usage_trend
  FROM weekly WINDOW win AS (PARTITION BY user_id, feature ORDER BY week_start)
),
flagged AS (
  SELECT *, usage_trend = 'decreasing' AND coalesce(lag(usage_trend) OVER (PARTITION BY user_id, feature ORDER BY week_start) = 'decreasing', false) AS flag,
         NOT EXISTS (SELECT 1 FROM uses u WHERE u.user_id = trends.user_id AND u.feature = trends.feature
                     AND u.event_date BETWEEN trends.week_start + 7 AND trends.week_start + 36) AS churned
  FROM trends
),
kept AS (SELECT * FROM flagged WHERE week_start + 36 <= (SELECT d FROM as_of))
SELECT feature,
       CAST(count(*) FILTER (WHERE flag) AS BIGINT) AS flagged_weeks,
       CAST(count(*) FILTER (WHERE flag AND churned) AS BIGINT) AS flagged_churned,
       CAST(round(100.0 * count(*) FILTER (WHERE flag AND churned) / nullif(count(*) FILTER (WHERE flag), 0), 1) AS DOUBLE) AS flagged_churn_pct,
       CAST(count(*) FILTER (WHERE NOT flag) AS BIGINT) AS other_weeks,
       CAST(count(*) FILTER (WHERE NOT flag AND churned) AS BIGINT) AS other_churned,
       CAST(round(100.0 * count(*) FILTER (WHERE NOT flag AND churned) / nullif(count(*) FILTER (WHERE NOT flag), 0), 1) AS DOUBLE) AS other_churn_pct
FROM kept GROUP BY feature
