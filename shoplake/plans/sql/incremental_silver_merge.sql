SELECT user_id, COUNT(*) AS total_events,
       COUNT(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       SUM(price) AS total_spent,
       SUM(price) / NULLIF(COUNT(price), 0) AS avg_price
FROM (
  SELECT user_id, event_type, price FROM shop_events
  UNION ALL
  SELECT user_id, event_type, price FROM event_batches
  WHERE (batch_id, attempt) IN (SELECT batch_id, MAX(attempt) FROM event_batches GROUP BY batch_id)
) GROUP BY user_id
