-- Trials whose label contradicts more than half of the trials with equal features.
WITH t AS (
  SELECT * FROM scale_trials
  WHERE left_weight IS NOT NULL AND left_distance IS NOT NULL AND right_weight IS NOT NULL AND right_distance IS NOT NULL
),
g AS (SELECT left_weight, left_distance, right_weight, right_distance, count(*) AS n_group FROM t GROUP BY ALL),
m AS (
  SELECT left_weight, left_distance, right_weight, right_distance, label AS majority_label, count(*) AS n_majority
  FROM t GROUP BY ALL
)
SELECT trial_id, subject_id, label, majority_label, n_group, n_majority
FROM t JOIN g USING (left_weight, left_distance, right_weight, right_distance)
JOIN m USING (left_weight, left_distance, right_weight, right_distance)
WHERE 2 * n_majority > n_group AND label <> majority_label
