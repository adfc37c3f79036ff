-- Recall of class L under the sum-rule predictor.
WITH scored AS (
    SELECT trial_id, label,
           CASE WHEN left_weight + left_distance > right_weight + right_distance THEN 'L'
                WHEN left_weight + left_distance < right_weight + right_distance THEN 'R'
                ELSE 'B' END AS prediction
    FROM scale_trials
    WHERE left_weight IS NOT NULL AND left_distance IS NOT NULL AND right_weight IS NOT NULL AND right_distance IS NOT NULL
)
SELECT CAST(count(*) FILTER (WHERE label = 'L') AS BIGINT) AS support,
       CAST(count(*) FILTER (WHERE label = 'L' AND prediction = 'L') AS BIGINT) AS hits,
       CAST(count(*) FILTER (WHERE label = 'L' AND prediction = 'L') AS DOUBLE)
           / NULLIF(count(*) FILTER (WHERE label = 'L'), 0) AS class_recall
FROM scored
