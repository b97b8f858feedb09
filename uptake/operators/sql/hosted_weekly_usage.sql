-- Weekly uses per pair with running total and week ordinal, on the warehouse events.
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
)
SELECT user_id, feature, week_start, uses_this_week,
       CAST(sum(uses_this_week) OVER (PARTITION BY user_id, feature ORDER BY week_start
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative_uses_to_date,
       CAST(row_number() OVER (PARTITION BY user_id, feature ORDER BY week_start) AS BIGINT) AS week_number
FROM weekly
