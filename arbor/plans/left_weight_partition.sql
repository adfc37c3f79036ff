-- Class counts on each side of left_weight >= 3 (null on the false side).
SELECT coalesce(left_weight >= 3, false) AS side, label, CAST(count(*) AS BIGINT) AS n
FROM scale_trials
GROUP BY ALL
