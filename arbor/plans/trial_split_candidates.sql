-- Distinct observed values of each trial feature with their trial counts.
SELECT feature, CAST(threshold AS INTEGER) AS threshold, CAST(count(*) AS BIGINT) AS n
FROM (
    SELECT 'left_weight' AS feature, left_weight AS threshold FROM scale_trials
    UNION ALL
    SELECT 'left_distance' AS feature, left_distance AS threshold FROM scale_trials
    UNION ALL
    SELECT 'right_weight' AS feature, right_weight AS threshold FROM scale_trials
    UNION ALL
    SELECT 'right_distance' AS feature, right_distance AS threshold FROM scale_trials
) t
WHERE threshold IS NOT NULL
GROUP BY feature, threshold
