WITH s AS (SELECT DISTINCT * FROM model_scores WHERE score IS NOT NULL)
, tot AS (SELECT model_id, split, count(*) FILTER (WHERE label = 1) AS n_pos,
                     count(*) FILTER (WHERE label <> 1) AS n_neg FROM s GROUP BY model_id, split)
-- Precision and recall at 500 thresholds i * (1/499), the last being 1.0, by direct comparison.
, g AS (SELECT CAST(i AS INTEGER) AS threshold_index, CASE WHEN i = 499 THEN 1.0 ELSE i * (1.0::DOUBLE / 499) END AS threshold
        FROM range(500) r(i)),
c AS (SELECT s.model_id, s.split, g.threshold_index, g.threshold,
             count(*) FILTER (WHERE s.score >= g.threshold AND s.label = 1) AS tp,
             count(*) FILTER (WHERE s.score >= g.threshold AND s.label <> 1) AS fp
      FROM s, g GROUP BY s.model_id, s.split, g.threshold_index, g.threshold)
SELECT c.model_id, c.split, c.threshold_index, c.threshold, CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp,
       CAST(tot.n_pos - tp AS BIGINT) AS fn, tp / (tp + fp)::DOUBLE AS precision,
       CASE WHEN tot.n_pos > 0 THEN tp / tot.n_pos::DOUBLE END AS recall
FROM c JOIN tot USING (model_id, split) WHERE tp + fp > 0
