-- Pearson correlations of the four features over the valid lines.
WITH stripped AS (
    SELECT line_id, regexp_replace(line, '\r$', '') AS t FROM scale_lines
), fields AS (
    SELECT line_id, string_split(t, ',') AS p FROM stripped
), valid AS (
    SELECT line_id, trim(p[1]) AS label,
           TRY_CAST(trim(p[2]) AS INTEGER) AS left_weight, TRY_CAST(trim(p[3]) AS INTEGER) AS left_distance,
           TRY_CAST(trim(p[4]) AS INTEGER) AS right_weight, TRY_CAST(trim(p[5]) AS INTEGER) AS right_distance
    FROM fields
    WHERE len(p) = 5 AND trim(p[1]) IN ('L', 'B', 'R')
      AND regexp_full_match(trim(p[2]), '[0-9]+') AND regexp_full_match(trim(p[3]), '[0-9]+')
      AND regexp_full_match(trim(p[4]), '[0-9]+') AND regexp_full_match(trim(p[5]), '[0-9]+')
      AND TRY_CAST(trim(p[2]) AS INTEGER) BETWEEN 1 AND 5 AND TRY_CAST(trim(p[3]) AS INTEGER) BETWEEN 1 AND 5
      AND TRY_CAST(trim(p[4]) AS INTEGER) BETWEEN 1 AND 5 AND TRY_CAST(trim(p[5]) AS INTEGER) BETWEEN 1 AND 5
)
SELECT 'left_weight' AS col_a, 'left_weight' AS col_b, CASE WHEN count(*) FILTER (WHERE left_weight IS NOT NULL AND left_weight IS NOT NULL) >= 2 AND stddev_pop(left_weight) FILTER (WHERE left_weight IS NOT NULL AND left_weight IS NOT NULL) > 0 THEN 1.0 END AS r FROM valid
UNION ALL
SELECT 'left_weight' AS col_a, 'left_distance' AS col_b, CASE WHEN count(*) FILTER (WHERE left_weight IS NOT NULL AND left_distance IS NOT NULL) >= 2 AND stddev_pop(left_weight) FILTER (WHERE left_weight IS NOT NULL AND left_distance IS NOT NULL) > 0 AND stddev_pop(left_distance) FILTER (WHERE left_weight IS NOT NULL AND left_distance IS NOT NULL) > 0 THEN greatest(-1.0, least(1.0, covar_pop(left_weight, left_distance) FILTER (WHERE left_weight IS NOT NULL AND left_distance IS NOT NULL) / (stddev_pop(left_weight) FILTER (WHERE left_weight IS NOT NULL AND left_distance IS NOT NULL) * stddev_pop(left_distance) FILTER (WHERE left_weight IS NOT NULL AND left_distance IS NOT NULL)))) END AS r FROM valid
UNION ALL
SELECT 'left_weight' AS col_a, 'right_weight' AS col_b, CASE WHEN count(*) FILTER (WHERE left_weight IS NOT NULL AND right_weight IS NOT NULL) >= 2 AND stddev_pop(left_weight) FILTER (WHERE left_weight IS NOT NULL AND right_weight IS NOT NULL) > 0 AND stddev_pop(right_weight) FILTER (WHERE left_weight IS NOT NULL AND right_weight IS NOT NULL) > 0 THEN greatest(-1.0, least(1.0, covar_pop(left_weight, right_weight) FILTER (WHERE left_weight IS NOT NULL AND right_weight IS NOT NULL) / (stddev_pop(left_weight) FILTER (WHERE left_weight IS NOT NULL AND right_weight IS NOT NULL) * stddev_pop(right_weight) FILTER (WHERE left_weight IS NOT NULL AND right_weight IS NOT NULL)))) END AS r FROM valid
UNION ALL
SELECT 'left_weight' AS col_a, 'right_distance' AS col_b, CASE WHEN count(*) FILTER (WHERE left_weight IS NOT NULL AND right_distance IS NOT NULL) >= 2 AND stddev_pop(left_weight) FILTER (WHERE left_weight IS NOT NULL AND right_distance IS NOT NULL) > 0 AND stddev_pop(right_distance) FILTER (WHERE left_weight IS NOT NULL AND right_distance IS NOT NULL) > 0 THEN greatest(-1.0, least(1.0, covar_pop(left_weight, right_distance) FILTER (WHERE left_weight IS NOT NULL AND right_distance IS NOT NULL) / (stddev_pop(left_weight) FILTER (WHERE left_weight IS NOT NULL AND right_distance IS NOT NULL) * stddev_pop(right_distance) FILTER (WHERE left_weight IS NOT NULL AND right_distance IS NOT NULL)))) END AS r FROM valid
UNION ALL
SELECT 'left_distance' AS col_a, 'left_weight' AS col_b, CASE WHEN count(*) FILTER (WHERE left_distance IS NOT NULL AND left_weight IS NOT NULL) >= 2 AND stddev_pop(left_distance) FILTER (WHERE left_distance IS NOT NULL AND left_weight IS NOT NULL) > 0 AND stddev_pop(left_weight) FILTER (WHERE left_distance IS NOT NULL AND left_weight IS NOT NULL) > 0 THEN greatest(-1.0, least(1.0, covar_pop(left_distance, left_weight) FILTER (WHERE left_distance IS NOT NULL AND left_weight IS NOT NULL) / (stddev_pop(left_distance) FILTER (WHERE left_distance IS NOT NULL AND left_weight IS NOT NULL) * stddev_pop(left_weight) FILTER (WHERE left_distance IS NOT NULL AND left_weight IS NOT NULL)))) END AS r FROM valid
UNION ALL
SELECT 'left_distance' AS col_a, 'left_distance' AS col_b, CASE WHEN count(*) FILTER (WHERE left_distance IS NOT NULL AND left_distance IS NOT NULL) >= 2 AND stddev_pop(left_distance) FILTER (WHERE left_distance IS NOT NULL AND left_distance IS NOT NULL) > 0 THEN 1.0 END AS r FROM valid
UNION ALL
SELECT 'left_distance' AS col_a, 'right_weight' AS col_b, CASE WHEN count(*) FILTER (WHERE left_distance IS NOT NULL AND right_weight IS NOT NULL) >= 2 AND stddev_pop(left_distance) FILTER (WHERE left_distance IS NOT NULL AND right_weight IS NOT NULL) > 0 AND stddev_pop(right_weight) FILTER (WHERE left_distance IS NOT NULL AND right_weight IS NOT NULL) > 0 THEN greatest(-1.0, least(1.0, covar_pop(left_distance, right_weight) FILTER (WHERE left_distance IS NOT NULL AND right_weight IS NOT NULL) / (stddev_pop(left_distance) FILTER (WHERE left_distance IS NOT NULL AND right_weight IS NOT NULL) * stddev_pop(right_weight) FILTER (WHERE left_distance IS NOT NULL AND right_weight IS NOT NULL)))) END AS r FROM valid
UNION ALL
SELECT 'left_distance' AS col_a, 'right_distance' AS col_b, CASE WHEN count(*) FILTER (WHERE left_distance IS NOT NULL AND right_distance IS NOT NULL) >= 2 AND stddev_pop(left_distance) FILTER (WHERE left_distance IS NOT NULL AND right_distance IS NOT NULL) > 0 AND stddev_pop(right_distance) FILTER (WHERE left_distance IS NOT NULL AND right_distance IS NOT NULL) > 0 THEN greatest(-1.0, least(1.0, covar_pop(left_distance, right_distance) FILTER (WHERE left_distance IS NOT NULL AND right_distance IS NOT NULL) / (stddev_pop(left_distance) FILTER (WHERE left_distance IS NOT NULL AND right_distance IS NOT NULL) * stddev_pop(right_distance) FILTER (WHERE left_distance IS NOT NULL AND right_distance IS NOT NULL)))) END AS r FROM valid
UNION ALL
SELECT 'right_weight' AS col_a, 'left_weight' AS col_b, CASE WHEN count(*) FILTER (WHERE right_weight IS NOT NULL AND left_weight IS NOT NULL) >= 2 AND stddev_pop(right_weight) FILTER (WHERE right_weight IS NOT NULL AND left_weight IS NOT NULL) > 0 AND stddev_pop(left_weight) FILTER (WHERE right_weight IS NOT NULL AND left_weight IS NOT NULL) > 0 THEN greatest(-1.0, least(1.0, covar_pop(right_weight, left_weight) FILTER (WHERE right_weight IS NOT NULL AND left_weight IS NOT NULL) / (stddev_pop(right_weight) FILTER (WHERE right_weight IS NOT NULL AND left_weight IS NOT NULL) * stddev_pop(left_weight) FILTER (WHERE right_weight IS NOT NULL AND left_weight IS NOT NULL)))) END AS r FROM valid
UNION ALL
SELECT 'right_weight' AS col_a, 'left_distance' AS col_b, CASE WHEN count(*) FILTER (WHERE right_weight IS NOT NULL AND left_distance IS NOT NULL) >= 2 AND stddev_pop(right_weight) FILTER (WHERE right_weight IS NOT NULL AND left_distance IS NOT NULL) > 0 AND stddev_pop(left_distance) FILTER (WHERE right_weight IS NOT NULL AND left_distance IS NOT NULL) > 0 THEN greatest(-1.0, least(1.0, covar_pop(right_weight, left_distance) FILTER (WHERE right_weight IS NOT NULL AND left_distance IS NOT NULL) / (stddev_pop(right_weight) FILTER (WHERE right_weight IS NOT NULL AND left_distance IS NOT NULL) * stddev_pop(left_distance) FILTER (WHERE right_weight IS NOT NULL AND left_distance IS NOT NULL)))) END AS r FROM valid
UNION ALL
SELECT 'right_weight' AS col_a, 'right_weight' AS col_b, CASE WHEN count(*) FILTER (WHERE right_weight IS NOT NULL AND right_weight IS NOT NULL) >= 2 AND stddev_pop(right_weight) FILTER (WHERE right_weight IS NOT NULL AND right_weight IS NOT NULL) > 0 THEN 1.0 END AS r FROM valid
UNION ALL
SELECT 'right_weight' AS col_a, 'right_distance' AS col_b, CASE WHEN count(*) FILTER (WHERE right_weight IS NOT NULL AND right_distance IS NOT NULL) >= 2 AND stddev_pop(right_weight) FILTER (WHERE right_weight IS NOT NULL AND right_distance IS NOT NULL) > 0 AND stddev_pop(right_distance) FILTER (WHERE right_weight IS NOT NULL AND right_distance IS NOT NULL) > 0 THEN greatest(-1.0, least(1.0, covar_pop(right_weight, right_distance) FILTER (WHERE right_weight IS NOT NULL AND right_distance IS NOT NULL) / (stddev_pop(right_weight) FILTER (WHERE right_weight IS NOT NULL AND right_distance IS NOT NULL) * stddev_pop(right_distance) FILTER (WHERE right_weight IS NOT NULL AND right_distance IS NOT NULL)))) END AS r FROM valid
UNION ALL
SELECT 'right_distance' AS col_a, 'left_weight' AS col_b, CASE WHEN count(*) FILTER (WHERE right_distance IS NOT NULL AND left_weight IS NOT NULL) >= 2 AND stddev_pop(right_distance) FILTER (WHERE right_distance IS NOT NULL AND left_weight IS NOT NULL) > 0 AND stddev_pop(left_weight) FILTER (WHERE right_distance IS NOT NULL AND left_weight IS NOT NULL) > 0 THEN greatest(-1.0, least(1.0, covar_pop(right_distance, left_weight) FILTER (WHERE right_distance IS NOT NULL AND left_weight IS NOT NULL) / (stddev_pop(right_distance) FILTER (WHERE right_distance IS NOT NULL AND left_weight IS NOT NULL) * stddev_pop(left_weight) FILTER (WHERE right_distance IS NOT NULL AND left_weight IS NOT NULL)))) END AS r FROM valid
UNION ALL
SELECT 'right_distance' AS col_a, 'left_distance' AS col_b, CASE WHEN count(*) FILTER (WHERE right_distance IS NOT NULL AND left_distance IS NOT NULL) >= 2 AND stddev_pop(right_distance) FILTER (WHERE right_distance IS NOT NULL AND left_distance IS NOT NULL) > 0 AND stddev_pop(left_distance) FILTER (WHERE right_distance IS NOT NULL AND left_distance IS NOT NULL) > 0 THEN greatest(-1.0, least(1.0, covar_pop(right_distance, left_distance) FILTER (WHERE right_distance IS NOT NULL AND left_distance IS NOT NULL) / (stddev_pop(right_distance) FILTER (WHERE right_distance IS NOT NULL AND left_distance IS NOT NULL) * stddev_pop(left_distance) FILTER (WHERE right_distance IS NOT NULL AND left_distance IS NOT NULL)))) END AS r FROM valid
UNION ALL
SELECT 'right_distance' AS col_a, 'right_weight' AS col_b, CASE WHEN count(*) FILTER (WHERE right_distance IS NOT NULL AND right_weight IS NOT NULL) >= 2 AND stddev_pop(right_distance) FILTER (WHERE right_distance IS NOT NULL AND right_weight IS NOT NULL) > 0 AND stddev_pop(right_weight) FILTER (WHERE right_distance IS NOT NULL AND right_weight IS NOT NULL) > 0 THEN greatest(-1.0, least(1.0, covar_pop(right_distance, right_weight) FILTER (WHERE right_distance IS NOT NULL AND right_weight IS NOT NULL) / (stddev_pop(right_distance) FILTER (WHERE right_distance IS NOT NULL AND right_weight IS NOT NULL) * stddev_pop(right_weight) FILTER (WHERE right_distance IS NOT NULL AND right_weight IS NOT NULL)))) END AS r FROM valid
UNION ALL
SELECT 'right_distance' AS col_a, 'right_distance' AS col_b, CASE WHEN count(*) FILTER (WHERE right_distance IS NOT NULL AND right_distance IS NOT NULL) >= 2 AND stddev_pop(right_distance) FILTER (WHERE right_distance IS NOT NULL AND right_distance IS NOT NULL) > 0 THEN 1.0 END AS r FROM valid
