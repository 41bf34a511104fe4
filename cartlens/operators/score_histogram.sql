WITH s AS (SELECT DISTINCT * FROM model_scores WHERE score IS NOT NULL)
-- Twenty equal-width score bins per model, split and true class, all bins present.
, r AS (SELECT model_id, split, label,
               CASE WHEN min(score) = max(score) THEN min(score) - 0.5 ELSE min(score) END AS lo,
               CASE WHEN min(score) = max(score) THEN max(score) + 0.5 ELSE max(score) END AS hi
        FROM s GROUP BY model_id, split, label),
b AS (SELECT model_id, split, label, CAST(i AS INTEGER) AS bin, lo + i * ((hi - lo) / 20.0) AS bin_start,
             lo + (i + 1) * ((hi - lo) / 20.0) AS bin_end FROM r, range(20) t(i))
SELECT b.model_id, b.split, b.label, b.bin, b.bin_start, b.bin_end, CAST(count(s.score) AS BIGINT) AS n_rows
FROM b LEFT JOIN s ON s.model_id = b.model_id AND s.split = b.split AND s.label = b.label
  AND s.score >= b.bin_start AND (s.score < b.bin_end OR b.bin = 19)
GROUP BY b.model_id, b.split, b.label, b.bin, b.bin_start, b.bin_end
