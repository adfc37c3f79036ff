-- One row per index:value pair of the valid sparse lines.
WITH lines AS (
    SELECT example_id, line, rtrim(line, ' ') AS t FROM sparse_examples
), shaped AS (
    SELECT example_id, t,
           CAST(regexp_extract_all(t, ' +([0-9]+):', 1) AS INTEGER[]) AS idx,
           CAST(regexp_extract_all(t, ':([^ ]+)', 1) AS DOUBLE[]) AS vals
    FROM lines
    WHERE t <> '' AND NOT starts_with(line, '#')
      AND regexp_full_match(t, '(0|1|0\.0|1\.0)( +[0-9]{1,9}:[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)*')
), valid AS (
    SELECT example_id, CAST(split_part(t, ' ', 1) AS DOUBLE) AS label, idx, vals
    FROM shaped
    WHERE (len(idx) = 0 OR (list_min(idx) >= 1 AND list_max(idx) <= 4096))
      AND list_sort(idx) = idx AND len(list_distinct(idx)) = len(idx)
)
SELECT example_id, label, CAST(idx[i] AS INTEGER) AS feature_index, vals[i] AS value
FROM valid, range(1, len(idx) + 1) r(i)
