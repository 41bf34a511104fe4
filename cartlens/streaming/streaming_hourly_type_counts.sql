-- Events per UTC hour and event type.
SELECT date_trunc('hour', strptime(event_time, '%Y-%m-%d %H:%M:%S UTC')) AS window_start, event_type, count(*) AS n_events
FROM shop_events GROUP BY ALL
