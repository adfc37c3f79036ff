-- Accuracy of the sum-rule predictor.
WITH scored AS (
    SELECT trial_id, label,
           CASE WHEN left_weight + left_distance > right_weight + right_distance THEN 'L'
                WHEN left_weight + left_distance < right_weight + right_distance THEN 'R'
                ELSE 'B' END AS prediction
    FROM scale_trials
    WHERE left_weight IS NOT NULL AND left_distance IS NOT NULL AND right_weight IS NOT NULL AND right_distance IS NOT NULL
)
SELECT CAST(count(*) AS BIGINT) AS n,
       CAST(count(*) FILTER (WHERE label = prediction) AS BIGINT) AS correct,
       CAST(count(*) FILTER (WHERE label = prediction) AS DOUBLE) / NULLIF(count(*), 0) AS accuracy
FROM scored
