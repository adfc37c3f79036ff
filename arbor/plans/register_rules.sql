-- How many passenger records break each rule.
WITH t AS (
  SELECT *, max(loaded_at) OVER (PARTITION BY passenger_id) AS latest,
         row_number() OVER (PARTITION BY passenger_id, loaded_at) AS place
  FROM passengers
)
SELECT 'survived' AS rule, count(*) FILTER (survived NOT IN (0, 1)) AS n_broken, count(*) FILTER (survived NOT IN (0, 1)) / nullif(count(*), 0) AS share FROM t
UNION ALL SELECT 'pclass' AS rule, count(*) FILTER (pclass NOT IN (1, 2, 3)) AS n_broken, count(*) FILTER (pclass NOT IN (1, 2, 3)) / nullif(count(*), 0) AS share FROM t
UNION ALL SELECT 'sex' AS rule, count(*) FILTER (sex NOT IN ('male', 'female')) AS n_broken, count(*) FILTER (sex NOT IN ('male', 'female')) / nullif(count(*), 0) AS share FROM t
UNION ALL SELECT 'embarked' AS rule, count(*) FILTER (embarked NOT IN ('S', 'C', 'Q')) AS n_broken, count(*) FILTER (embarked NOT IN ('S', 'C', 'Q')) / nullif(count(*), 0) AS share FROM t
UNION ALL SELECT 'age' AS rule, count(*) FILTER (isnan(age) OR isinf(age) OR age < 0) AS n_broken, count(*) FILTER (isnan(age) OR isinf(age) OR age < 0) / nullif(count(*), 0) AS share FROM t
UNION ALL SELECT 'fare' AS rule, count(*) FILTER (isnan(fare) OR isinf(fare) OR fare < 0) AS n_broken, count(*) FILTER (isnan(fare) OR isinf(fare) OR fare < 0) / nullif(count(*), 0) AS share FROM t
UNION ALL SELECT 'sib_sp' AS rule, count(*) FILTER (sib_sp < 0) AS n_broken, count(*) FILTER (sib_sp < 0) / nullif(count(*), 0) AS share FROM t
UNION ALL SELECT 'parch' AS rule, count(*) FILTER (parch < 0) AS n_broken, count(*) FILTER (parch < 0) / nullif(count(*), 0) AS share FROM t
UNION ALL SELECT 'loaded_at' AS rule, count(*) FILTER (loaded_at < booked_at) AS n_broken, count(*) FILTER (loaded_at < booked_at) / nullif(count(*), 0) AS share FROM t
UNION ALL SELECT 'outdated' AS rule, count(*) FILTER (loaded_at < latest) AS n_broken, count(*) FILTER (loaded_at < latest) / nullif(count(*), 0) AS share FROM t
UNION ALL SELECT 'copy' AS rule, count(*) FILTER (place > 1) AS n_broken, count(*) FILTER (place > 1) / nullif(count(*), 0) AS share FROM t
