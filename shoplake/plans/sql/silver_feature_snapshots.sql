-- Silver features of each user over all events up to the end of each date that has events.
WITH ev AS (
    SELECT user_id, event_type, price, CAST(timezone('UTC', event_time) AS DATE) AS day
    FROM shop_events
)
SELECT snapshot_date, user_id, count(*) AS total_events,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       CAST(sum(CAST(price AS DECIMAL(38,10))) AS DOUBLE) AS total_spent,
       CAST(sum(CAST(price AS DECIMAL(38,10))) AS DOUBLE) / nullif(count(price), 0) AS avg_price
FROM (SELECT DISTINCT day AS snapshot_date FROM ev) JOIN ev ON day <= snapshot_date
GROUP BY snapshot_date, user_id
