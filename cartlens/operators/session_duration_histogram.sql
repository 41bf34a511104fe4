WITH e AS (SELECT *, strptime(event_time, '%Y-%m-%d %H:%M:%S UTC') AS ts FROM shop_events WHERE user_session IS NOT NULL)
, m AS (
  SELECT user_session, count(*) AS n_events, min(ts) AS first_time, max(ts) AS last_time,
         CAST(epoch(max(ts)) - epoch(min(ts)) AS BIGINT) AS span_seconds
  FROM e GROUP BY user_session HAVING count(*) > 1)
-- Twelve equal-width bins of minutes of multi-event sessions within an hour.
, v AS (SELECT span_seconds / 60.0 AS minutes FROM m WHERE span_seconds <= 3600),
r AS (SELECT CASE WHEN min(minutes) = max(minutes) THEN min(minutes) - 0.5 ELSE min(minutes) END AS lo,
             CASE WHEN min(minutes) = max(minutes) THEN max(minutes) + 0.5 ELSE max(minutes) END AS hi
      FROM v HAVING count(*) > 0),
b AS (SELECT CAST(i AS INTEGER) AS bin, lo + i * ((hi - lo) / 12.0) AS bin_start,
             lo + (i + 1) * ((hi - lo) / 12.0) AS bin_end FROM r, range(12) t(i))
SELECT b.bin, b.bin_start, b.bin_end,
       CAST(count(v.minutes) AS BIGINT) AS n_sessions
FROM b LEFT JOIN v ON v.minutes >= b.bin_start AND (v.minutes < b.bin_end OR b.bin = 11)
GROUP BY b.bin, b.bin_start, b.bin_end
