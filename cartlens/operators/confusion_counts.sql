WITH s AS (SELECT DISTINCT * FROM model_scores WHERE score IS NOT NULL)
-- Confusion counts per model and split at threshold 0.5 (score >= t is positive).
SELECT model_id, split,
       count(*) FILTER (WHERE score >= 0.5 AND label = 1) AS tp, count(*) FILTER (WHERE score >= 0.5 AND label <> 1) AS fp,
       count(*) FILTER (WHERE score < 0.5 AND label = 1) AS fn, count(*) FILTER (WHERE score < 0.5 AND label <> 1) AS tn
FROM s GROUP BY model_id, split
