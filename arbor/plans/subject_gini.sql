-- Gini impurity of the labels of each subject.
WITH per_label AS (
    SELECT subject_id, label, count(*) AS k FROM scale_trials GROUP BY subject_id, label
), sized AS (
    SELECT subject_id, k, sum(k) OVER (PARTITION BY subject_id) AS n FROM per_label
)
SELECT subject_id, CAST(max(n) AS BIGINT) AS n,
       1.0 - sum((CAST(k AS DOUBLE) / n) * (CAST(k AS DOUBLE) / n)) AS gini
FROM sized
GROUP BY subject_id
