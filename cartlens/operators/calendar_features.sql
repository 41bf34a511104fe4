-- UTC calendar fields of every distinct event time.
SELECT ts AS event_time, CAST(day(ts) AS INTEGER) AS day, CAST(hour(ts) AS INTEGER) AS hour,
       CAST(minute(ts) AS INTEGER) AS minute, CAST(isodow(ts) - 1 AS INTEGER) AS weekday
FROM (SELECT DISTINCT strptime(event_time, '%Y-%m-%d %H:%M:%S UTC') AS ts FROM shop_events) t
