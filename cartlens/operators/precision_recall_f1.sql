WITH s AS (SELECT DISTINCT * FROM model_scores WHERE score IS NOT NULL)
-- Positive-class precision, recall and F1; positive when score > 0.5; 0 when undefined.
, c AS (SELECT model_id, split,
       count(*) FILTER (WHERE score > 0.5 AND label = 1) AS tp, count(*) FILTER (WHERE score > 0.5 AND label <> 1) AS fp,
       count(*) FILTER (WHERE score <= 0.5 AND label = 1) AS fn FROM s GROUP BY model_id, split)
SELECT model_id, split,
       CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp)::DOUBLE END AS precision,
       CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn)::DOUBLE END AS recall,
       CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2 * tp / (2 * tp + fp + fn)::DOUBLE END AS f1
FROM c
