-- Typed rows of the valid lines of the headerless trials file.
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
SELECT * FROM valid
