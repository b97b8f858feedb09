-- Warehouse accounts in the canonical user shape.
WITH users AS (
  SELECT CAST(user_id AS VARCHAR) AS user_id,
         CASE WHEN activated_at IS NULL THEN 'trial' ELSE 'activated' END AS user_type,
         CAST(created_at AS DATE) AS signup_date
  FROM product_users
)
SELECT user_id, user_type, signup_date FROM users
