WITH s AS (SELECT DISTINCT * FROM model_scores WHERE score IS NOT NULL)
, tot AS (SELECT model_id, split, count(*) FILTER (WHERE label = 1) AS n_pos,
                     count(*) FILTER (WHERE label <> 1) AS n_neg FROM s GROUP BY model_id, split)
-- Share of (positive, negative) pairs ordered correctly, ties counting one half.
, pos AS (SELECT model_id, split, score FROM s WHERE label = 1),
neg AS (SELECT model_id, split, score FROM s WHERE label <> 1),
pairs AS (SELECT p.model_id, p.split,
                 sum(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0.0 END) AS wins
          FROM pos p JOIN neg n USING (model_id, split) GROUP BY p.model_id, p.split)
SELECT tot.model_id, tot.split, tot.n_pos, tot.n_neg,
       CASE WHEN tot.n_pos > 0 AND tot.n_neg > 0 THEN pairs.wins / (tot.n_pos * tot.n_neg)::DOUBLE END AS auc
FROM tot LEFT JOIN pairs USING (model_id, split)
