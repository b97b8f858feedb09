-- Warehouse engagement events in the canonical event shape.
SELECT CAST(user_id AS VARCHAR) AS user_id, event_name AS feature, event_type, occurred_at AS event_time
FROM product_events
WHERE event_type = 'engagement' AND user_id IS NOT NULL AND event_name IS NOT NULL AND occurred_at IS NOT NULL
