WITH s AS (SELECT DISTINCT * FROM model_scores WHERE score IS NOT NULL)
, tot AS (SELECT model_id, split, count(*) FILTER (WHERE label = 1) AS n_pos,
                     count(*) FILTER (WHERE label <> 1) AS n_neg FROM s GROUP BY model_id, split)
, per AS (SELECT model_id, split, score, count(*) FILTER (WHERE label = 1) AS pos,
                     count(*) FILTER (WHERE label <> 1) AS neg FROM s GROUP BY model_id, split, score),
d AS (SELECT per.*, tot.n_pos, tot.n_neg,
             sum(pos) OVER (PARTITION BY model_id, split ORDER BY score DESC ROWS UNBOUNDED PRECEDING) AS tp,
             sum(neg) OVER (PARTITION BY model_id, split ORDER BY score DESC ROWS UNBOUNDED PRECEDING) AS fp
      FROM per JOIN tot USING (model_id, split))
-- Precision and recall at every distinct score, plus the end point.
SELECT model_id, split, score AS threshold, CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp,
       tp / (tp + fp)::DOUBLE AS precision, CASE WHEN n_pos > 0 THEN tp / n_pos::DOUBLE ELSE 1.0 END AS recall
FROM d
UNION ALL
SELECT model_id, split, NULL, 0, 0, 1.0, 0.0 FROM tot
