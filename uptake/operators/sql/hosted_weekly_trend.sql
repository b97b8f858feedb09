-- Week-over-week change between neighbouring active weeks, on the warehouse events.
WITH valid AS (
  SELECT CAST(user_id AS VARCHAR) AS user_id, event_name AS feature, event_type, occurred_at AS event_time
  FROM product_events
  WHERE event_type = 'engagement' AND user_id IS NOT NULL AND event_name IS NOT NULL AND occurred_at IS NOT NULL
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
lagged AS (
  SELECT *, lag(uses_this_week) OVER win AS prev_raw, lag(uses_this_week, 2, 0) OVER win AS prev2,
         lead(uses_this_week, 1, 0) OVER win AS next_week_uses,
         sum(uses_this_week) OVER (win ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_uses
  FROM weekly WINDOW win AS (PARTITION BY user_id, feature ORDER BY week_start)
)
SELECT user_id, feature, week_start, uses_this_week, CAST(cumulative_uses AS BIGINT) AS cumulative_uses,
       CAST(coalesce(prev_raw, 0) AS BIGINT) AS prev_week_uses, CAST(next_week_uses AS BIGINT) AS next_week_uses,
       CAST(uses_this_week - coalesce(prev_raw, 0) AS BIGINT) AS wow_delta,
       CASE WHEN prev_raw IS NULL THEN 'new' WHEN uses_this_week > prev_raw THEN 'increasing'
            WHEN uses_this_week < prev_raw THEN 'decreasing' ELSE 'flat' END AS usage_trend,
       CAST(CASE WHEN uses_this_week > coalesce(prev_raw, 0) AND coalesce(prev_raw, 0) > prev2 THEN 1 ELSE 0 END AS BIGINT)
         AS two_week_growth_streak
FROM lagged
