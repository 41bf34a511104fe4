WITH s AS (SELECT DISTINCT * FROM model_scores WHERE score IS NOT NULL)
-- Class 1 when the score reaches 0.5.
SELECT model_id, row_id, split, label, score, CASE WHEN score >= 0.5 THEN 1 ELSE 0 END AS prediction FROM s
