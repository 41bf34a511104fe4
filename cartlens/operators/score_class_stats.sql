WITH s AS (SELECT DISTINCT * FROM model_scores WHERE score IS NOT NULL)
-- Rows, mean and median score per model, split and true class.
SELECT model_id, split, label, count(*) AS n_rows, avg(score) AS mean_score, median(score) AS median_score
FROM s GROUP BY model_id, split, label
