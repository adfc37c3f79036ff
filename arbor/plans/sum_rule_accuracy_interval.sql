-- 95% normal interval of the sum-rule predictor's accuracy.
WITH scored AS (
    SELECT trial_id, label,
           CASE WHEN left_weight + left_distance > right_weight + right_distance THEN 'L'
                WHEN left_weight + left_distance < right_weight + right_distance THEN 'R'
                ELSE 'B' END AS prediction
    FROM scale_trials
    WHERE left_weight IS NOT NULL AND left_distance IS NOT NULL AND right_weight IS NOT NULL AND right_distance IS NOT NULL
), acc AS (
    SELECT count(*) AS n, CAST(count(*) FILTER (WHERE label = prediction) AS DOUBLE) / NULLIF(count(*), 0) AS a FROM scored
)
SELECT CAST(n AS BIGINT) AS n, a AS accuracy,
       1.96 * sqrt(a * (1 - a) / n) AS half_width,
       a - 1.96 * sqrt(a * (1 - a) / n) AS low,
       a + 1.96 * sqrt(a * (1 - a) / n) AS high
FROM acc
