-- Correlation of every non-zero sparse feature with the label over all valid lines.
WITH lines AS (SELECT example_id, trim(line) AS line FROM sparse_examples),
shaped AS (
  SELECT example_id, split_part(line, ' ', 1)::double AS label,
         regexp_extract_all(line, ' +([0-9]+):', 1)::int[] AS idx, regexp_extract_all(line, ':([^ ]+)', 1)::double[] AS val
  FROM lines WHERE regexp_full_match(line, '(0|1|0\.0|1\.0)( +[0-9]{1,9}:[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)*')
),
valid AS (
  SELECT * FROM shaped WHERE idx = list_sort(list_distinct(idx)) AND coalesce(list_min(idx), 1) >= 1 AND coalesce(list_max(idx), 1) <= 4096
),
total AS (SELECT count(*)::double AS n, sum(label) AS ones FROM valid),
pairs AS (SELECT label, unnest(idx) AS feature_index, unnest(val) AS x FROM valid),
sums AS (
  SELECT feature_index, count(*) AS n_lines, sum(x) AS x, sum(x * x) AS xx, sum(x * label) AS xy FROM pairs WHERE x <> 0 GROUP BY feature_index
),
scored AS (
  SELECT feature_index, n_lines,
         coalesce((n * xy - x * ones) / nullif(sqrt(greatest(n * xx - x * x, 0) * (n * ones - ones * ones)), 0), 0) AS r, n
  FROM sums, total
)
SELECT feature_index, n_lines, r, n * r * r AS score FROM scored
