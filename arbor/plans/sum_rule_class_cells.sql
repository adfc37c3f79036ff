-- One-vs-rest cells of every class under the sum-rule predictor.
WITH scored AS (
    SELECT trial_id, label,
           CASE WHEN left_weight + left_distance > right_weight + right_distance THEN 'L'
                WHEN left_weight + left_distance < right_weight + right_distance THEN 'R'
                ELSE 'B' END AS prediction
    FROM scale_trials
    WHERE left_weight IS NOT NULL AND left_distance IS NOT NULL AND right_weight IS NOT NULL AND right_distance IS NOT NULL
), cls AS (
    SELECT label AS c FROM scored UNION SELECT prediction FROM scored
), cells AS (
    SELECT c AS class,
           CAST(count(*) FILTER (WHERE label = c) AS BIGINT) AS support,
           CAST(count(*) FILTER (WHERE label = c AND prediction = c) AS BIGINT) AS tp,
           CAST(count(*) FILTER (WHERE label <> c AND prediction = c) AS BIGINT) AS fp,
           CAST(count(*) FILTER (WHERE label = c AND prediction <> c) AS BIGINT) AS fn,
           CAST(count(*) FILTER (WHERE label <> c AND prediction <> c) AS BIGINT) AS tn
    FROM cls JOIN scored ON true
    GROUP BY c
)
SELECT class, support, tp, fp, fn, tn FROM cells
