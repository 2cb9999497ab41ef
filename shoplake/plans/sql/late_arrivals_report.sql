SELECT CAST(timezone('UTC', event_time) AS DATE) AS event_date, COUNT(*) AS n_rows,
       COUNT(*) FILTER (WHERE epoch_us(received_at) - epoch_us(event_time) > 3600000000) AS late_rows,
       MAX(CAST(trunc((epoch_us(received_at) - epoch_us(event_time)) / 1000000) AS BIGINT)) AS max_delay_seconds
FROM shop_events GROUP BY 1
