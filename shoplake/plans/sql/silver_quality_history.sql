-- NULL counts of the silver table as built from the events received up to each month's end.
WITH ev AS (
    SELECT user_id, event_type, price,
           CAST(date_trunc('month', timezone('UTC', received_at)) AS DATE) AS month
    FROM shop_events
), silver AS (
    SELECT publish_month, user_id, count(*) AS total_events,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       CAST(sum(CAST(price AS DECIMAL(38,10))) AS DOUBLE) AS total_spent,
       CAST(sum(CAST(price AS DECIMAL(38,10))) AS DOUBLE) / nullif(count(price), 0) AS avg_price
    FROM (SELECT DISTINCT month AS publish_month FROM ev) JOIN ev ON month <= publish_month
    GROUP BY publish_month, user_id
)
SELECT publish_month, count(*) AS n_users,
       count(*) FILTER (WHERE user_id IS NULL) AS user_id,
       count(*) FILTER (WHERE total_events IS NULL) AS total_events,
       count(*) FILTER (WHERE purchases IS NULL) AS purchases,
       count(*) FILTER (WHERE total_spent IS NULL) AS total_spent,
       count(*) FILTER (WHERE avg_price IS NULL) AS avg_price
FROM silver
GROUP BY publish_month
