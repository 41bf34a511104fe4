-- Distinct event time texts and the UTC instants they name.
SELECT event_time AS event_time_text, strptime(event_time, '%Y-%m-%d %H:%M:%S UTC') AS event_time
FROM (SELECT DISTINCT event_time FROM shop_events) t
