WITH s AS (SELECT DISTINCT * FROM model_scores WHERE score IS NOT NULL)
-- Mean score and positive share in 20 right-closed bins with exact decimal edges.
, b AS (SELECT *, least(greatest(CAST(ceil(CAST(score AS DECIMAL(18, 10)) * 20) AS INTEGER) - 1, 0), 19) AS bin FROM s)
SELECT model_id, split, bin, count(*) AS n_rows, avg(score) AS mean_score,
       avg(CASE WHEN label = 1 THEN 1.0 ELSE 0.0 END) AS positive_rate
FROM b GROUP BY model_id, split, bin
