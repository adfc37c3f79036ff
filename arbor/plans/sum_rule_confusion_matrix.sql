-- Zero-filled confusion counts of the sum-rule predictor.
WITH scored AS (
    SELECT trial_id, label,
           CASE WHEN left_weight + left_distance > right_weight + right_distance THEN 'L'
                WHEN left_weight + left_distance < right_weight + right_distance THEN 'R'
                ELSE 'B' END AS prediction
    FROM scale_trials
    WHERE left_weight IS NOT NULL AND left_distance IS NOT NULL AND right_weight IS NOT NULL AND right_distance IS NOT NULL
), cls AS (
    SELECT label AS c FROM scored UNION SELECT prediction FROM scored
), cm AS (
    SELECT label, prediction, count(*) AS n FROM scored GROUP BY ALL
)
SELECT a.c AS label, b.c AS prediction, CAST(coalesce(cm.n, 0) AS BIGINT) AS n
FROM cls a JOIN cls b ON true
LEFT JOIN cm ON cm.label = a.c AND cm.prediction = b.c
