-- First and last use, lifetime uses, active days and span per pair, on the warehouse events.
WITH valid AS (
  SELECT CAST(user_id AS VARCHAR) AS user_id, event_name AS feature, event_type, occurred_at AS event_time
  FROM product_events
  WHERE event_type = 'engagement' AND user_id IS NOT NULL AND event_name IS NOT NULL AND occurred_at IS NOT NULL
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
