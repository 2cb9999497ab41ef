SELECT source_file, COUNT(*) AS n_rows, COUNT(DISTINCT user_id) AS n_users,
       MIN(event_time) AS min_event_time, MAX(event_time) AS max_event_time,
       COUNT(*) FILTER (WHERE date_trunc('month', timezone('UTC', event_time))
                          <> date_trunc('month', timezone('UTC', received_at))) AS other_month_rows
FROM shop_events GROUP BY source_file
