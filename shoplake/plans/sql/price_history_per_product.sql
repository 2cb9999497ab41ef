WITH pts AS (
  SELECT DISTINCT product_id, event_time, price FROM shop_events WHERE price > 0
), seq AS (
  SELECT *, lag(price) OVER (PARTITION BY product_id ORDER BY event_time, price) AS prev
  FROM pts
)
SELECT product_id, COUNT(DISTINCT price) AS n_prices, MIN(price) AS min_price,
       MAX(price) AS max_price,
       arg_min(price, (event_time, price)) AS first_price,
       arg_min(price, (-epoch_us(event_time), price)) AS last_price,
       COUNT(*) FILTER (WHERE prev IS NOT NULL AND prev <> price) AS n_changes
FROM seq GROUP BY product_id
