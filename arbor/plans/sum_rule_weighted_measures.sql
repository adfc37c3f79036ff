-- Support-weighted one-vs-rest measures of the sum-rule predictor.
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
), measures AS (
    SELECT class, support,
           coalesce(CAST(tp + tn AS DOUBLE) / NULLIF(tp + fp + fn + tn, 0), 0) AS accuracy,
           coalesce(CAST(tp AS DOUBLE) / NULLIF(tp + fp, 0), 0) AS precision,
           coalesce(CAST(tn AS DOUBLE) / NULLIF(tn + fp, 0), 0) AS specificity,
           coalesce(CAST(tp AS DOUBLE) / NULLIF(tp + fn, 0), 0) AS recall,
           coalesce(CAST(tp AS DOUBLE) / NULLIF(tp + (fp + fn) / 2.0, 0), 0) AS f1
    FROM cells
)
SELECT CAST(sum(support) AS BIGINT) AS n,
       sum(accuracy * support) / sum(support) AS accuracy,
       sum(precision * support) / sum(support) AS precision,
       sum(specificity * support) / sum(support) AS specificity,
       sum(recall * support) / sum(support) AS recall,
       sum(f1 * support) / sum(support) AS f1
FROM measures
