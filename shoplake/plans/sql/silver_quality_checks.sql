WITH f AS (
SELECT user_id, COUNT(*) AS total_events,
       COUNT(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       SUM(price) AS total_spent,
       SUM(price) / NULLIF(COUNT(price), 0) AS avg_price
FROM shop_events GROUP BY user_id
)
SELECT COUNT(*) AS n_users,
       COUNT(*) - COUNT(user_id) AS user_id,
       COUNT(*) - COUNT(total_events) AS total_events,
       COUNT(*) - COUNT(purchases) AS purchases,
       COUNT(*) - COUNT(total_spent) AS total_spent,
       COUNT(*) - COUNT(avg_price) AS avg_price
FROM f
