-- Pairwise-complete Pearson correlations of the numeric passenger columns.

SELECT 'survived' AS col_a, 'survived' AS col_b, CAST(count(*) FILTER (WHERE survived IS NOT NULL AND NOT isnan(CAST(survived AS DOUBLE)) AND survived IS NOT NULL AND NOT isnan(CAST(survived AS DOUBLE))) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE survived IS NOT NULL AND NOT isnan(CAST(survived AS DOUBLE)) AND survived IS NOT NULL AND NOT isnan(CAST(survived AS DOUBLE))) >= 2 AND stddev_pop(survived) FILTER (WHERE survived IS NOT NULL AND NOT isnan(CAST(survived AS DOUBLE)) AND survived IS NOT NULL AND NOT isnan(CAST(survived AS DOUBLE))) > 0 THEN 1.0 END AS r FROM passengers
UNION ALL
SELECT 'survived' AS col_a, 'pclass' AS col_b, CAST(count(*) FILTER (WHERE survived IS NOT NULL AND NOT isnan(CAST(survived AS DOUBLE)) AND pclass IS NOT NULL AND NOT isnan(CAST(pclass AS DOUBLE))) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE survived IS NOT NULL AND NOT isnan(CAST(survived AS DOUBLE)) AND pclass IS NOT NULL AND NOT isnan(CAST(pclass AS DOUBLE))) >= 2 AND stddev_pop(survived) FILTER (WHERE survived IS NOT NULL AND NOT isnan(CAST(survived AS DOUBLE)) AND pclass IS NOT NULL AND NOT isnan(CAST(pclass AS DOUBLE))) > 0 AND stddev_pop(pclass) FILTER (WHERE survived IS NOT NULL AND NOT isnan(CAST(survived AS DOUBLE)) AND pclass IS NOT NULL AND NOT isnan(CAST(pclass AS DOUBLE))) > 0 THEN greatest(-1.0, least(1.0, covar_pop(survived, pclass) FILTER (WHERE survived IS NOT NULL AND NOT isnan(CAST(survived AS DOUBLE)) AND pclass IS NOT NULL AND NOT isnan(CAST(pclass AS DOUBLE))) / (stddev_pop(survived) FILTER (WHERE survived IS NOT NULL AND NOT isnan(CAST(survived AS DOUBLE)) AND pclass IS NOT NULL AND NOT isnan(CAST(pclass AS DOUBLE))) * stddev_pop(pclass) FILTER (WHERE survived IS NOT NULL AND NOT isnan(CAST(survived AS DOUBLE)) AND pclass IS NOT NULL AND NOT isnan(CAST(pclass AS DOUBLE)))))) END AS r FROM passengers
UNION ALL
SELECT 'survived' AS col_a, 'age' AS col_b, CAST(count(*) FILTER (WHERE survived IS NOT NULL AND NOT isnan(CAST(survived AS DOUBLE)) AND age IS NOT NULL AND NOT isnan(CAST(age AS DOUBLE))) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE survived IS NOT NULL AND NOT isnan(CAST(survived AS DOUBLE)) AND age IS NOT NULL AND NOT isnan(CAST(age AS DOUBLE))) >= 2 AND stddev_pop(survived) FILTER (WHERE survived IS NOT NULL AND NOT isnan(CAST(survived AS DOUBLE)) AND age IS NOT NULL AND NOT isnan(CAST(age AS DOUBLE))) > 0 AND stddev_pop(age) FILTER (WHERE survived IS NOT NULL AND NOT isnan(CAST(survived AS DOUBLE)) AND age IS NOT NULL AND NOT isnan(CAST(age AS DOUBLE))) > 0 THEN greatest(-1.0, least(1.0, covar_pop(survived, age) FILTER (WHERE survived IS NOT NULL AND NOT isnan(CAST(survived AS DOUBLE)) AND age IS NOT NULL AND NOT isnan(CAST(age AS DOUBLE))) / (stddev_pop(survived) FILTER (WHERE survived IS NOT NULL AND NOT isnan(CAST(survived AS DOUBLE)) AND age IS NOT NULL AND NOT isnan(CAST(age AS DOUBLE))) * stddev_pop(age) FILTER (WHERE survived IS NOT NULL AND NOT isnan(CAST(survived AS DOUBLE)) AND age IS NOT NULL AND NOT isnan(CAST(age AS DOUBLE)))))) END AS r FROM passengers
UNION ALL
SELECT 'survived' AS col_a, 'sib_sp' AS col_b, CAST(count(*) FILTER (WHERE survived IS NOT NULL AND NOT isnan(CAST(survived AS DOUBLE)) AND sib_sp IS NOT NULL AND NOT isnan(CAST(sib_sp AS DOUBLE))) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE survived IS NOT NULL AND NOT isnan(CAST(survived AS DOUBLE)) AND sib_sp IS NOT NULL AND NOT isnan(CAST(sib_sp AS DOUBLE))) >= 2 AND stddev_pop(survived) FILTER (WHERE survived IS NOT NULL AND NOT isnan(CAST(survived AS DOUBLE)) AND sib_sp IS NOT NULL AND NOT isnan(CAST(sib_sp AS DOUBLE))) > 0 AND stddev_pop(sib_sp) FILTER (WHERE survived IS NOT NULL AND NOT isnan(CAST(survived AS DOUBLE)) AND sib_sp IS NOT NULL AND NOT isnan(CAST(sib_sp AS DOUBLE))) > 0 THEN greatest(-1.0, least(1.0, covar_pop(survived, sib_sp) FILTER (WHERE survived IS NOT NULL AND NOT isnan(CAST(survived AS DOUBLE)) AND sib_sp IS NOT NULL AND NOT isnan(CAST(sib_sp AS DOUBLE))) / (stddev_pop(survived) FILTER (WHERE survived IS NOT NULL AND NOT isnan(CAST(survived AS DOUBLE)) AND sib_sp IS NOT NULL AND NOT isnan(CAST(sib_sp AS DOUBLE))) * stddev_pop(sib_sp) FILTER (WHERE survived IS NOT NULL AND NOT isnan(CAST(survived AS DOUBLE)) AND sib_sp IS NOT NULL AND NOT isnan(CAST(sib_sp AS DOUBLE)))))) END AS r FROM passengers
UNION ALL
SELECT 'survived' AS col_a, 'parch' AS col_b, CAST(count(*) FILTER (WHERE survived IS NOT NULL AND NOT isnan(CAST(survived AS DOUBLE)) AND parch IS NOT NULL AND NOT isnan(CAST(parch AS DOUBLE))) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE survived IS NOT NULL AND NOT isnan(CAST(survived AS DOUBLE)) AND parch IS NOT NULL AND NOT isnan(CAST(parch AS DOUBLE))) >= 2 AND stddev_pop(survived) FILTER (WHERE survived IS NOT NULL AND NOT isnan(CAST(survived AS DOUBLE)) AND parch IS NOT NULL AND NOT isnan(CAST(parch AS DOUBLE))) > 0 AND stddev_pop(parch) FILTER (WHERE survived IS NOT NULL AND NOT isnan(CAST(survived AS DOUBLE)) AND parch IS NOT NULL AND NOT isnan(CAST(parch AS DOUBLE))) > 0 THEN greatest(-1.0, least(1.0, covar_pop(survived, parch) FILTER (WHERE survived IS NOT NULL AND NOT isnan(CAST(survived AS DOUBLE)) AND parch IS NOT NULL AND NOT isnan(CAST(parch AS DOUBLE))) / (stddev_pop(survived) FILTER (WHERE survived IS NOT NULL AND NOT isnan(CAST(survived AS DOUBLE)) AND parch IS NOT NULL AND NOT isnan(CAST(parch AS DOUBLE))) * stddev_pop(parch) FILTER (WHERE survived IS NOT NULL AND NOT isnan(CAST(survived AS DOUBLE)) AND parch IS NOT NULL AND NOT isnan(CAST(parch AS DOUBLE)))))) END AS r FROM passengers
UNION ALL
SELECT 'survived' AS col_a, 'fare' AS col_b, CAST(count(*) FILTER (WHERE survived IS NOT NULL AND NOT isnan(CAST(survived AS DOUBLE)) AND fare IS NOT NULL AND NOT isnan(CAST(fare AS DOUBLE))) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE survived IS NOT NULL AND NOT isnan(CAST(survived AS DOUBLE)) AND fare IS NOT NULL AND NOT isnan(CAST(fare AS DOUBLE))) >= 2 AND stddev_pop(survived) FILTER (WHERE survived IS NOT NULL AND NOT isnan(CAST(survived AS DOUBLE)) AND fare IS NOT NULL AND NOT isnan(CAST(fare AS DOUBLE))) > 0 AND stddev_pop(fare) FILTER (WHERE survived IS NOT NULL AND NOT isnan(CAST(survived AS DOUBLE)) AND fare IS NOT NULL AND NOT isnan(CAST(fare AS DOUBLE))) > 0 THEN greatest(-1.0, least(1.0, covar_pop(survived, fare) FILTER (WHERE survived IS NOT NULL AND NOT isnan(CAST(survived AS DOUBLE)) AND fare IS NOT NULL AND NOT isnan(CAST(fare AS DOUBLE))) / (stddev_pop(survived) FILTER (WHERE survived IS NOT NULL AND NOT isnan(CAST(survived AS DOUBLE)) AND fare IS NOT NULL AND NOT isnan(CAST(fare AS DOUBLE))) * stddev_pop(fare) FILTER (WHERE survived IS NOT NULL AND NOT isnan(CAST(survived AS DOUBLE)) AND fare IS NOT NULL AND NOT isnan(CAST(fare AS DOUBLE)))))) END AS r FROM passengers
UNION ALL
SELECT 'pclass' AS col_a, 'survived' AS col_b, CAST(count(*) FILTER (WHERE pclass IS NOT NULL AND NOT isnan(CAST(pclass AS DOUBLE)) AND survived IS NOT NULL AND NOT isnan(CAST(survived AS DOUBLE))) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE pclass IS NOT NULL AND NOT isnan(CAST(pclass AS DOUBLE)) AND survived IS NOT NULL AND NOT isnan(CAST(survived AS DOUBLE))) >= 2 AND stddev_pop(pclass) FILTER (WHERE pclass IS NOT NULL AND NOT isnan(CAST(pclass AS DOUBLE)) AND survived IS NOT NULL AND NOT isnan(CAST(survived AS DOUBLE))) > 0 AND stddev_pop(survived) FILTER (WHERE pclass IS NOT NULL AND NOT isnan(CAST(pclass AS DOUBLE)) AND survived IS NOT NULL AND NOT isnan(CAST(survived AS DOUBLE))) > 0 THEN greatest(-1.0, least(1.0, covar_pop(pclass, survived) FILTER (WHERE pclass IS NOT NULL AND NOT isnan(CAST(pclass AS DOUBLE)) AND survived IS NOT NULL AND NOT isnan(CAST(survived AS DOUBLE))) / (stddev_pop(pclass) FILTER (WHERE pclass IS NOT NULL AND NOT isnan(CAST(pclass AS DOUBLE)) AND survived IS NOT NULL AND NOT isnan(CAST(survived AS DOUBLE))) * stddev_pop(survived) FILTER (WHERE pclass IS NOT NULL AND NOT isnan(CAST(pclass AS DOUBLE)) AND survived IS NOT NULL AND NOT isnan(CAST(survived AS DOUBLE)))))) END AS r FROM passengers
UNION ALL
SELECT 'pclass' AS col_a, 'pclass' AS col_b, CAST(count(*) FILTER (WHERE pclass IS NOT NULL AND NOT isnan(CAST(pclass AS DOUBLE)) AND pclass IS NOT NULL AND NOT isnan(CAST(pclass AS DOUBLE))) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE pclass IS NOT NULL AND NOT isnan(CAST(pclass AS DOUBLE)) AND pclass IS NOT NULL AND NOT isnan(CAST(pclass AS DOUBLE))) >= 2 AND stddev_pop(pclass) FILTER (WHERE pclass IS NOT NULL AND NOT isnan(CAST(pclass AS DOUBLE)) AND pclass IS NOT NULL AND NOT isnan(CAST(pclass AS DOUBLE))) > 0 THEN 1.0 END AS r FROM passengers
UNION ALL
SELECT 'pclass' AS col_a, 'age' AS col_b, CAST(count(*) FILTER (WHERE pclass IS NOT NULL AND NOT isnan(CAST(pclass AS DOUBLE)) AND age IS NOT NULL AND NOT isnan(CAST(age AS DOUBLE))) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE pclass IS NOT NULL AND NOT isnan(CAST(pclass AS DOUBLE)) AND age IS NOT NULL AND NOT isnan(CAST(age AS DOUBLE))) >= 2 AND stddev_pop(pclass) FILTER (WHERE pclass IS NOT NULL AND NOT isnan(CAST(pclass AS DOUBLE)) AND age IS NOT NULL AND NOT isnan(CAST(age AS DOUBLE))) > 0 AND stddev_pop(age) FILTER (WHERE pclass IS NOT NULL AND NOT isnan(CAST(pclass AS DOUBLE)) AND age IS NOT NULL AND NOT isnan(CAST(age AS DOUBLE))) > 0 THEN greatest(-1.0, least(1.0, covar_pop(pclass, age) FILTER (WHERE pclass IS NOT NULL AND NOT isnan(CAST(pclass AS DOUBLE)) AND age IS NOT NULL AND NOT isnan(CAST(age AS DOUBLE))) / (stddev_pop(pclass) FILTER (WHERE pclass IS NOT NULL AND NOT isnan(CAST(pclass AS DOUBLE)) AND age IS NOT NULL AND NOT isnan(CAST(age AS DOUBLE))) * stddev_pop(age) FILTER (WHERE pclass IS NOT NULL AND NOT isnan(CAST(pclass AS DOUBLE)) AND age IS NOT NULL AND NOT isnan(CAST(age AS DOUBLE)))))) END AS r FROM passengers
UNION ALL
SELECT 'pclass' AS col_a, 'sib_sp' AS col_b, CAST(count(*) FILTER (WHERE pclass IS NOT NULL AND NOT isnan(CAST(pclass AS DOUBLE)) AND sib_sp IS NOT NULL AND NOT isnan(CAST(sib_sp AS DOUBLE))) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE pclass IS NOT NULL AND NOT isnan(CAST(pclass AS DOUBLE)) AND sib_sp IS NOT NULL AND NOT isnan(CAST(sib_sp AS DOUBLE))) >= 2 AND stddev_pop(pclass) FILTER (WHERE pclass IS NOT NULL AND NOT isnan(CAST(pclass AS DOUBLE)) AND sib_sp IS NOT NULL AND NOT isnan(CAST(sib_sp AS DOUBLE))) > 0 AND stddev_pop(sib_sp) FILTER (WHERE pclass IS NOT NULL AND NOT isnan(CAST(pclass AS DOUBLE)) AND sib_sp IS NOT NULL AND NOT isnan(CAST(sib_sp AS DOUBLE))) > 0 THEN greatest(-1.0, least(1.0, covar_pop(pclass, sib_sp) FILTER (WHERE pclass IS NOT NULL AND NOT isnan(CAST(pclass AS DOUBLE)) AND sib_sp IS NOT NULL AND NOT isnan(CAST(sib_sp AS DOUBLE))) / (stddev_pop(pclass) FILTER (WHERE pclass IS NOT NULL AND NOT isnan(CAST(pclass AS DOUBLE)) AND sib_sp IS NOT NULL AND NOT isnan(CAST(sib_sp AS DOUBLE))) * stddev_pop(sib_sp) FILTER (WHERE pclass IS NOT NULL AND NOT isnan(CAST(pclass AS DOUBLE)) AND sib_sp IS NOT NULL AND NOT isnan(CAST(sib_sp AS DOUBLE)))))) END AS r FROM passengers
UNION ALL
SELECT 'pclass' AS col_a, 'parch' AS col_b, CAST(count(*) FILTER (WHERE pclass IS NOT NULL AND NOT isnan(CAST(pclass AS DOUBLE)) AND parch IS NOT NULL AND NOT isnan(CAST(parch AS DOUBLE))) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE pclass IS NOT NULL AND NOT isnan(CAST(pclass AS DOUBLE)) AND parch IS NOT NULL AND NOT isnan(CAST(parch AS DOUBLE))) >= 2 AND stddev_pop(pclass) FILTER (WHERE pclass IS NOT NULL AND NOT isnan(CAST(pclass AS DOUBLE)) AND parch IS NOT NULL AND NOT isnan(CAST(parch AS DOUBLE))) > 0 AND stddev_pop(parch) FILTER (WHERE pclass IS NOT NULL AND NOT isnan(CAST(pclass AS DOUBLE)) AND parch IS NOT NULL AND NOT isnan(CAST(parch AS DOUBLE))) > 0 THEN greatest(-1.0, least(1.0, covar_pop(pclass, parch) FILTER (WHERE pclass IS NOT NULL AND NOT isnan(CAST(pclass AS DOUBLE)) AND parch IS NOT NULL AND NOT isnan(CAST(parch AS DOUBLE))) / (stddev_pop(pclass) FILTER (WHERE pclass IS NOT NULL AND NOT isnan(CAST(pclass AS DOUBLE)) AND parch IS NOT NULL AND NOT isnan(CAST(parch AS DOUBLE))) * stddev_pop(parch) FILTER (WHERE pclass IS NOT NULL AND NOT isnan(CAST(pclass AS DOUBLE)) AND parch IS NOT NULL AND NOT isnan(CAST(parch AS DOUBLE)))))) END AS r FROM passengers
UNION ALL
SELECT 'pclass' AS col_a, 'fare' AS col_b, CAST(count(*) FILTER (WHERE pclass IS NOT NULL AND NOT isnan(CAST(pclass AS DOUBLE)) AND fare IS NOT NULL AND NOT isnan(CAST(fare AS DOUBLE))) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE pclass IS NOT NULL AND NOT isnan(CAST(pclass AS DOUBLE)) AND fare IS NOT NULL AND NOT isnan(CAST(fare AS DOUBLE))) >= 2 AND stddev_pop(pclass) FILTER (WHERE pclass IS NOT NULL AND NOT isnan(CAST(pclass AS DOUBLE)) AND fare IS NOT NULL AND NOT isnan(CAST(fare AS DOUBLE))) > 0 AND stddev_pop(fare) FILTER (WHERE pclass IS NOT NULL AND NOT isnan(CAST(pclass AS DOUBLE)) AND fare IS NOT NULL AND NOT isnan(CAST(fare AS DOUBLE))) > 0 THEN greatest(-1.0, least(1.0, covar_pop(pclass, fare) FILTER (WHERE pclass IS NOT NULL AND NOT isnan(CAST(pclass AS DOUBLE)) AND fare IS NOT NULL AND NOT isnan(CAST(fare AS DOUBLE))) / (stddev_pop(pclass) FILTER (WHERE pclass IS NOT NULL AND NOT isnan(CAST(pclass AS DOUBLE)) AND fare IS NOT NULL AND NOT isnan(CAST(fare AS DOUBLE))) * stddev_pop(fare) FILTER (WHERE pclass IS NOT NULL AND NOT isnan(CAST(pclass AS DOUBLE)) AND fare IS NOT NULL AND NOT isnan(CAST(fare AS DOUBLE)))))) END AS r FROM passengers
UNION ALL
SELECT 'age' AS col_a, 'survived' AS col_b, CAST(count(*) FILTER (WHERE age IS NOT NULL AND NOT isnan(CAST(age AS DOUBLE)) AND survived IS NOT NULL AND NOT isnan(CAST(survived AS DOUBLE))) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE age IS NOT NULL AND NOT isnan(CAST(age AS DOUBLE)) AND survived IS NOT NULL AND NOT isnan(CAST(survived AS DOUBLE))) >= 2 AND stddev_pop(age) FILTER (WHERE age IS NOT NULL AND NOT isnan(CAST(age AS DOUBLE)) AND survived IS NOT NULL AND NOT isnan(CAST(survived AS DOUBLE))) > 0 AND stddev_pop(survived) FILTER (WHERE age IS NOT NULL AND NOT isnan(CAST(age AS DOUBLE)) AND survived IS NOT NULL AND NOT isnan(CAST(survived AS DOUBLE))) > 0 THEN greatest(-1.0, least(1.0, covar_pop(age, survived) FILTER (WHERE age IS NOT NULL AND NOT isnan(CAST(age AS DOUBLE)) AND survived IS NOT NULL AND NOT isnan(CAST(survived AS DOUBLE))) / (stddev_pop(age) FILTER (WHERE age IS NOT NULL AND NOT isnan(CAST(age AS DOUBLE)) AND survived IS NOT NULL AND NOT isnan(CAST(survived AS DOUBLE))) * stddev_pop(survived) FILTER (WHERE age IS NOT NULL AND NOT isnan(CAST(age AS DOUBLE)) AND survived IS NOT NULL AND NOT isnan(CAST(survived AS DOUBLE)))))) END AS r FROM passengers
UNION ALL
SELECT 'age' AS col_a, 'pclass' AS col_b, CAST(count(*) FILTER (WHERE age IS NOT NULL AND NOT isnan(CAST(age AS DOUBLE)) AND pclass IS NOT NULL AND NOT isnan(CAST(pclass AS DOUBLE))) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE age IS NOT NULL AND NOT isnan(CAST(age AS DOUBLE)) AND pclass IS NOT NULL AND NOT isnan(CAST(pclass AS DOUBLE))) >= 2 AND stddev_pop(age) FILTER (WHERE age IS NOT NULL AND NOT isnan(CAST(age AS DOUBLE)) AND pclass IS NOT NULL AND NOT isnan(CAST(pclass AS DOUBLE))) > 0 AND stddev_pop(pclass) FILTER (WHERE age IS NOT NULL AND NOT isnan(CAST(age AS DOUBLE)) AND pclass IS NOT NULL AND NOT isnan(CAST(pclass AS DOUBLE))) > 0 THEN greatest(-1.0, least(1.0, covar_pop(age, pclass) FILTER (WHERE age IS NOT NULL AND NOT isnan(CAST(age AS DOUBLE)) AND pclass IS NOT NULL AND NOT isnan(CAST(pclass AS DOUBLE))) / (stddev_pop(age) FILTER (WHERE age IS NOT NULL AND NOT isnan(CAST(age AS DOUBLE)) AND pclass IS NOT NULL AND NOT isnan(CAST(pclass AS DOUBLE))) * stddev_pop(pclass) FILTER (WHERE age IS NOT NULL AND NOT isnan(CAST(age AS DOUBLE)) AND pclass IS NOT NULL AND NOT isnan(CAST(pclass AS DOUBLE)))))) END AS r FROM passengers
UNION ALL
SELECT 'age' AS col_a, 'age' AS col_b, CAST(count(*) FILTER (WHERE age IS NOT NULL AND NOT isnan(CAST(age AS DOUBLE)) AND age IS NOT NULL AND NOT isnan(CAST(age AS DOUBLE))) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE age IS NOT NULL AND NOT isnan(CAST(age AS DOUBLE)) AND age IS NOT NULL AND NOT isnan(CAST(age AS DOUBLE))) >= 2 AND stddev_pop(age) FILTER (WHERE age IS NOT NULL AND NOT isnan(CAST(age AS DOUBLE)) AND age IS NOT NULL AND NOT isnan(CAST(age AS DOUBLE))) > 0 THEN 1.0 END AS r FROM passengers
UNION ALL
SELECT 'age' AS col_a, 'sib_sp' AS col_b, CAST(count(*) FILTER (WHERE age IS NOT NULL AND NOT isnan(CAST(age AS DOUBLE)) AND sib_sp IS NOT NULL AND NOT isnan(CAST(sib_sp AS DOUBLE))) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE age IS NOT NULL AND NOT isnan(CAST(age AS DOUBLE)) AND sib_sp IS NOT NULL AND NOT isnan(CAST(sib_sp AS DOUBLE))) >= 2 AND stddev_pop(age) FILTER (WHERE age IS NOT NULL AND NOT isnan(CAST(age AS DOUBLE)) AND sib_sp IS NOT NULL AND NOT isnan(CAST(sib_sp AS DOUBLE))) > 0 AND stddev_pop(sib_sp) FILTER (WHERE age IS NOT NULL AND NOT isnan(CAST(age AS DOUBLE)) AND sib_sp IS NOT NULL AND NOT isnan(CAST(sib_sp AS DOUBLE))) > 0 THEN greatest(-1.0, least(1.0, covar_pop(age, sib_sp) FILTER (WHERE age IS NOT NULL AND NOT isnan(CAST(age AS DOUBLE)) AND sib_sp IS NOT NULL AND NOT isnan(CAST(sib_sp AS DOUBLE))) / (stddev_pop(age) FILTER (WHERE age IS NOT NULL AND NOT isnan(CAST(age AS DOUBLE)) AND sib_sp IS NOT NULL AND NOT isnan(CAST(sib_sp AS DOUBLE))) * stddev_pop(sib_sp) FILTER (WHERE age IS NOT NULL AND NOT isnan(CAST(age AS DOUBLE)) AND sib_sp IS NOT NULL AND NOT isnan(CAST(sib_sp AS DOUBLE)))))) END AS r FROM passengers
UNION ALL
SELECT 'age' AS col_a, 'parch' AS col_b, CAST(count(*) FILTER (WHERE age IS NOT NULL AND NOT isnan(CAST(age AS DOUBLE)) AND parch IS NOT NULL AND NOT isnan(CAST(parch AS DOUBLE))) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE age IS NOT NULL AND NOT isnan(CAST(age AS DOUBLE)) AND parch IS NOT NULL AND NOT isnan(CAST(parch AS DOUBLE))) >= 2 AND stddev_pop(age) FILTER (WHERE age IS NOT NULL AND NOT isnan(CAST(age AS DOUBLE)) AND parch IS NOT NULL AND NOT isnan(CAST(parch AS DOUBLE))) > 0 AND stddev_pop(parch) FILTER (WHERE age IS NOT NULL AND NOT isnan(CAST(age AS DOUBLE)) AND parch IS NOT NULL AND NOT isnan(CAST(parch AS DOUBLE))) > 0 THEN greatest(-1.0, least(1.0, covar_pop(age, parch) FILTER (WHERE age IS NOT NULL AND NOT isnan(CAST(age AS DOUBLE)) AND parch IS NOT NULL AND NOT isnan(CAST(parch AS DOUBLE))) / (stddev_pop(age) FILTER (WHERE age IS NOT NULL AND NOT isnan(CAST(age AS DOUBLE)) AND parch IS NOT NULL AND NOT isnan(CAST(parch AS DOUBLE))) * stddev_pop(parch) FILTER (WHERE age IS NOT NULL AND NOT isnan(CAST(age AS DOUBLE)) AND parch IS NOT NULL AND NOT isnan(CAST(parch AS DOUBLE)))))) END AS r FROM passengers
UNION ALL
SELECT 'age' AS col_a, 'fare' AS col_b, CAST(count(*) FILTER (WHERE age IS NOT NULL AND NOT isnan(CAST(age AS DOUBLE)) AND fare IS NOT NULL AND NOT isnan(CAST(fare AS DOUBLE))) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE age IS NOT NULL AND NOT isnan(CAST(age AS DOUBLE)) AND fare IS NOT NULL AND NOT isnan(CAST(fare AS DOUBLE))) >= 2 AND stddev_pop(age) FILTER (WHERE age IS NOT NULL AND NOT isnan(CAST(age AS DOUBLE)) AND fare IS NOT NULL AND NOT isnan(CAST(fare AS DOUBLE))) > 0 AND stddev_pop(fare) FILTER (WHERE age IS NOT NULL AND NOT isnan(CAST(age AS DOUBLE)) AND fare IS NOT NULL AND NOT isnan(CAST(fare AS DOUBLE))) > 0 THEN greatest(-1.0, least(1.0, covar_pop(age, fare) FILTER (WHERE age IS NOT NULL AND NOT isnan(CAST(age AS DOUBLE)) AND fare IS NOT NULL AND NOT isnan(CAST(fare AS DOUBLE))) / (stddev_pop(age) FILTER (WHERE age IS NOT NULL AND NOT isnan(CAST(age AS DOUBLE)) AND fare IS NOT NULL AND NOT isnan(CAST(fare AS DOUBLE))) * stddev_pop(fare) FILTER (WHERE age IS NOT NULL AND NOT isnan(CAST(age AS DOUBLE)) AND fare IS NOT NULL AND NOT isnan(CAST(fare AS DOUBLE)))))) END AS r FROM passengers
UNION ALL
SELECT 'sib_sp' AS col_a, 'survived' AS col_b, CAST(count(*) FILTER (WHERE sib_sp IS NOT NULL AND NOT isnan(CAST(sib_sp AS DOUBLE)) AND survived IS NOT NULL AND NOT isnan(CAST(survived AS DOUBLE))) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE sib_sp IS NOT NULL AND NOT isnan(CAST(sib_sp AS DOUBLE)) AND survived IS NOT NULL AND NOT isnan(CAST(survived AS DOUBLE))) >= 2 AND stddev_pop(sib_sp) FILTER (WHERE sib_sp IS NOT NULL AND NOT isnan(CAST(sib_sp AS DOUBLE)) AND survived IS NOT NULL AND NOT isnan(CAST(survived AS DOUBLE))) > 0 AND stddev_pop(survived) FILTER (WHERE sib_sp IS NOT NULL AND NOT isnan(CAST(sib_sp AS DOUBLE)) AND survived IS NOT NULL AND NOT isnan(CAST(survived AS DOUBLE))) > 0 THEN greatest(-1.0, least(1.0, covar_pop(sib_sp, survived) FILTER (WHERE sib_sp IS NOT NULL AND NOT isnan(CAST(sib_sp AS DOUBLE)) AND survived IS NOT NULL AND NOT isnan(CAST(survived AS DOUBLE))) / (stddev_pop(sib_sp) FILTER (WHERE sib_sp IS NOT NULL AND NOT isnan(CAST(sib_sp AS DOUBLE)) AND survived IS NOT NULL AND NOT isnan(CAST(survived AS DOUBLE))) * stddev_pop(survived) FILTER (WHERE sib_sp IS NOT NULL AND NOT isnan(CAST(sib_sp AS DOUBLE)) AND survived IS NOT NULL AND NOT isnan(CAST(survived AS DOUBLE)))))) END AS r FROM passengers
UNION ALL
SELECT 'sib_sp' AS col_a, 'pclass' AS col_b, CAST(count(*) FILTER (WHERE sib_sp IS NOT NULL AND NOT isnan(CAST(sib_sp AS DOUBLE)) AND pclass IS NOT NULL AND NOT isnan(CAST(pclass AS DOUBLE))) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE sib_sp IS NOT NULL AND NOT isnan(CAST(sib_sp AS DOUBLE)) AND pclass IS NOT NULL AND NOT isnan(CAST(pclass AS DOUBLE))) >= 2 AND stddev_pop(sib_sp) FILTER (WHERE sib_sp IS NOT NULL AND NOT isnan(CAST(sib_sp AS DOUBLE)) AND pclass IS NOT NULL AND NOT isnan(CAST(pclass AS DOUBLE))) > 0 AND stddev_pop(pclass) FILTER (WHERE sib_sp IS NOT NULL AND NOT isnan(CAST(sib_sp AS DOUBLE)) AND pclass IS NOT NULL AND NOT isnan(CAST(pclass AS DOUBLE))) > 0 THEN greatest(-1.0, least(1.0, covar_pop(sib_sp, pclass) FILTER (WHERE sib_sp IS NOT NULL AND NOT isnan(CAST(sib_sp AS DOUBLE)) AND pclass IS NOT NULL AND NOT isnan(CAST(pclass AS DOUBLE))) / (stddev_pop(sib_sp) FILTER (WHERE sib_sp IS NOT NULL AND NOT isnan(CAST(sib_sp AS DOUBLE)) AND pclass IS NOT NULL AND NOT isnan(CAST(pclass AS DOUBLE))) * stddev_pop(pclass) FILTER (WHERE sib_sp IS NOT NULL AND NOT isnan(CAST(sib_sp AS DOUBLE)) AND pclass IS NOT NULL AND NOT isnan(CAST(pclass AS DOUBLE)))))) END AS r FROM passengers
UNION ALL
SELECT 'sib_sp' AS col_a, 'age' AS col_b, CAST(count(*) FILTER (WHERE sib_sp IS NOT NULL AND NOT isnan(CAST(sib_sp AS DOUBLE)) AND age IS NOT NULL AND NOT isnan(CAST(age AS DOUBLE))) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE sib_sp IS NOT NULL AND NOT isnan(CAST(sib_sp AS DOUBLE)) AND age IS NOT NULL AND NOT isnan(CAST(age AS DOUBLE))) >= 2 AND stddev_pop(sib_sp) FILTER (WHERE sib_sp IS NOT NULL AND NOT isnan(CAST(sib_sp AS DOUBLE)) AND age IS NOT NULL AND NOT isnan(CAST(age AS DOUBLE))) > 0 AND stddev_pop(age) FILTER (WHERE sib_sp IS NOT NULL AND NOT isnan(CAST(sib_sp AS DOUBLE)) AND age IS NOT NULL AND NOT isnan(CAST(age AS DOUBLE))) > 0 THEN greatest(-1.0, least(1.0, covar_pop(sib_sp, age) FILTER (WHERE sib_sp IS NOT NULL AND NOT isnan(CAST(sib_sp AS DOUBLE)) AND age IS NOT NULL AND NOT isnan(CAST(age AS DOUBLE))) / (stddev_pop(sib_sp) FILTER (WHERE sib_sp IS NOT NULL AND NOT isnan(CAST(sib_sp AS DOUBLE)) AND age IS NOT NULL AND NOT isnan(CAST(age AS DOUBLE))) * stddev_pop(age) FILTER (WHERE sib_sp IS NOT NULL AND NOT isnan(CAST(sib_sp AS DOUBLE)) AND age IS NOT NULL AND NOT isnan(CAST(age AS DOUBLE)))))) END AS r FROM passengers
UNION ALL
SELECT 'sib_sp' AS col_a, 'sib_sp' AS col_b, CAST(count(*) FILTER (WHERE sib_sp IS NOT NULL AND NOT isnan(CAST(sib_sp AS DOUBLE)) AND sib_sp IS NOT NULL AND NOT isnan(CAST(sib_sp AS DOUBLE))) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE sib_sp IS NOT NULL AND NOT isnan(CAST(sib_sp AS DOUBLE)) AND sib_sp IS NOT NULL AND NOT isnan(CAST(sib_sp AS DOUBLE))) >= 2 AND stddev_pop(sib_sp) FILTER (WHERE sib_sp IS NOT NULL AND NOT isnan(CAST(sib_sp AS DOUBLE)) AND sib_sp IS NOT NULL AND NOT isnan(CAST(sib_sp AS DOUBLE))) > 0 THEN 1.0 END AS r FROM passengers
UNION ALL
SELECT 'sib_sp' AS col_a, 'parch' AS col_b, CAST(count(*) FILTER (WHERE sib_sp IS NOT NULL AND NOT isnan(CAST(sib_sp AS DOUBLE)) AND parch IS NOT NULL AND NOT isnan(CAST(parch AS DOUBLE))) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE sib_sp IS NOT NULL AND NOT isnan(CAST(sib_sp AS DOUBLE)) AND parch IS NOT NULL AND NOT isnan(CAST(parch AS DOUBLE))) >= 2 AND stddev_pop(sib_sp) FILTER (WHERE sib_sp IS NOT NULL AND NOT isnan(CAST(sib_sp AS DOUBLE)) AND parch IS NOT NULL AND NOT isnan(CAST(parch AS DOUBLE))) > 0 AND stddev_pop(parch) FILTER (WHERE sib_sp IS NOT NULL AND NOT isnan(CAST(sib_sp AS DOUBLE)) AND parch IS NOT NULL AND NOT isnan(CAST(parch AS DOUBLE))) > 0 THEN greatest(-1.0, least(1.0, covar_pop(sib_sp, parch) FILTER (WHERE sib_sp IS NOT NULL AND NOT isnan(CAST(sib_sp AS DOUBLE)) AND parch IS NOT NULL AND NOT isnan(CAST(parch AS DOUBLE))) / (stddev_pop(sib_sp) FILTER (WHERE sib_sp IS NOT NULL AND NOT isnan(CAST(sib_sp AS DOUBLE)) AND parch IS NOT NULL AND NOT isnan(CAST(parch AS DOUBLE))) * stddev_pop(parch) FILTER (WHERE sib_sp IS NOT NULL AND NOT isnan(CAST(sib_sp AS DOUBLE)) AND parch IS NOT NULL AND NOT isnan(CAST(parch AS DOUBLE)))))) END AS r FROM passengers
UNION ALL
SELECT 'sib_sp' AS col_a, 'fare' AS col_b, CAST(count(*) FILTER (WHERE sib_sp IS NOT NULL AND NOT isnan(CAST(sib_sp AS DOUBLE)) AND fare IS NOT NULL AND NOT isnan(CAST(fare AS DOUBLE))) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE sib_sp IS NOT NULL AND NOT isnan(CAST(sib_sp AS DOUBLE)) AND fare IS NOT NULL AND NOT isnan(CAST(fare AS DOUBLE))) >= 2 AND stddev_pop(sib_sp) FILTER (WHERE sib_sp IS NOT NULL AND NOT isnan(CAST(sib_sp AS DOUBLE)) AND fare IS NOT NULL AND NOT isnan(CAST(fare AS DOUBLE))) > 0 AND stddev_pop(fare) FILTER (WHERE sib_sp IS NOT NULL AND NOT isnan(CAST(sib_sp AS DOUBLE)) AND fare IS NOT NULL AND NOT isnan(CAST(fare AS DOUBLE))) > 0 THEN greatest(-1.0, least(1.0, covar_pop(sib_sp, fare) FILTER (WHERE sib_sp IS NOT NULL AND NOT isnan(CAST(sib_sp AS DOUBLE)) AND fare IS NOT NULL AND NOT isnan(CAST(fare AS DOUBLE))) / (stddev_pop(sib_sp) FILTER (WHERE sib_sp IS NOT NULL AND NOT isnan(CAST(sib_sp AS DOUBLE)) AND fare IS NOT NULL AND NOT isnan(CAST(fare AS DOUBLE))) * stddev_pop(fare) FILTER (WHERE sib_sp IS NOT NULL AND NOT isnan(CAST(sib_sp AS DOUBLE)) AND fare IS NOT NULL AND NOT isnan(CAST(fare AS DOUBLE)))))) END AS r FROM passengers
UNION ALL
SELECT 'parch' AS col_a, 'survived' AS col_b, CAST(count(*) FILTER (WHERE parch IS NOT NULL AND NOT isnan(CAST(parch AS DOUBLE)) AND survived IS NOT NULL AND NOT isnan(CAST(survived AS DOUBLE))) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE parch IS NOT NULL AND NOT isnan(CAST(parch AS DOUBLE)) AND survived IS NOT NULL AND NOT isnan(CAST(survived AS DOUBLE))) >= 2 AND stddev_pop(parch) FILTER (WHERE parch IS NOT NULL AND NOT isnan(CAST(parch AS DOUBLE)) AND survived IS NOT NULL AND NOT isnan(CAST(survived AS DOUBLE))) > 0 AND stddev_pop(survived) FILTER (WHERE parch IS NOT NULL AND NOT isnan(CAST(parch AS DOUBLE)) AND survived IS NOT NULL AND NOT isnan(CAST(survived AS DOUBLE))) > 0 THEN greatest(-1.0, least(1.0, covar_pop(parch, survived) FILTER (WHERE parch IS NOT NULL AND NOT isnan(CAST(parch AS DOUBLE)) AND survived IS NOT NULL AND NOT isnan(CAST(survived AS DOUBLE))) / (stddev_pop(parch) FILTER (WHERE parch IS NOT NULL AND NOT isnan(CAST(parch AS DOUBLE)) AND survived IS NOT NULL AND NOT isnan(CAST(survived AS DOUBLE))) * stddev_pop(survived) FILTER (WHERE parch IS NOT NULL AND NOT isnan(CAST(parch AS DOUBLE)) AND survived IS NOT NULL AND NOT isnan(CAST(survived AS DOUBLE)))))) END AS r FROM passengers
UNION ALL
SELECT 'parch' AS col_a, 'pclass' AS col_b, CAST(count(*) FILTER (WHERE parch IS NOT NULL AND NOT isnan(CAST(parch AS DOUBLE)) AND pclass IS NOT NULL AND NOT isnan(CAST(pclass AS DOUBLE))) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE parch IS NOT NULL AND NOT isnan(CAST(parch AS DOUBLE)) AND pclass IS NOT NULL AND NOT isnan(CAST(pclass AS DOUBLE))) >= 2 AND stddev_pop(parch) FILTER (WHERE parch IS NOT NULL AND NOT isnan(CAST(parch AS DOUBLE)) AND pclass IS NOT NULL AND NOT isnan(CAST(pclass AS DOUBLE))) > 0 AND stddev_pop(pclass) FILTER (WHERE parch IS NOT NULL AND NOT isnan(CAST(parch AS DOUBLE)) AND pclass IS NOT NULL AND NOT isnan(CAST(pclass AS DOUBLE))) > 0 THEN greatest(-1.0, least(1.0, covar_pop(parch, pclass) FILTER (WHERE parch IS NOT NULL AND NOT isnan(CAST(parch AS DOUBLE)) AND pclass IS NOT NULL AND NOT isnan(CAST(pclass AS DOUBLE))) / (stddev_pop(parch) FILTER (WHERE parch IS NOT NULL AND NOT isnan(CAST(parch AS DOUBLE)) AND pclass IS NOT NULL AND NOT isnan(CAST(pclass AS DOUBLE))) * stddev_pop(pclass) FILTER (WHERE parch IS NOT NULL AND NOT isnan(CAST(parch AS DOUBLE)) AND pclass IS NOT NULL AND NOT isnan(CAST(pclass AS DOUBLE)))))) END AS r FROM passengers
UNION ALL
SELECT 'parch' AS col_a, 'age' AS col_b, CAST(count(*) FILTER (WHERE parch IS NOT NULL AND NOT isnan(CAST(parch AS DOUBLE)) AND age IS NOT NULL AND NOT isnan(CAST(age AS DOUBLE))) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE parch IS NOT NULL AND NOT isnan(CAST(parch AS DOUBLE)) AND age IS NOT NULL AND NOT isnan(CAST(age AS DOUBLE))) >= 2 AND stddev_pop(parch) FILTER (WHERE parch IS NOT NULL AND NOT isnan(CAST(parch AS DOUBLE)) AND age IS NOT NULL AND NOT isnan(CAST(age AS DOUBLE))) > 0 AND stddev_pop(age) FILTER (WHERE parch IS NOT NULL AND NOT isnan(CAST(parch AS DOUBLE)) AND age IS NOT NULL AND NOT isnan(CAST(age AS DOUBLE))) > 0 THEN greatest(-1.0, least(1.0, covar_pop(parch, age) FILTER (WHERE parch IS NOT NULL AND NOT isnan(CAST(parch AS DOUBLE)) AND age IS NOT NULL AND NOT isnan(CAST(age AS DOUBLE))) / (stddev_pop(parch) FILTER (WHERE parch IS NOT NULL AND NOT isnan(CAST(parch AS DOUBLE)) AND age IS NOT NULL AND NOT isnan(CAST(age AS DOUBLE))) * stddev_pop(age) FILTER (WHERE parch IS NOT NULL AND NOT isnan(CAST(parch AS DOUBLE)) AND age IS NOT NULL AND NOT isnan(CAST(age AS DOUBLE)))))) END AS r FROM passengers
UNION ALL
SELECT 'parch' AS col_a, 'sib_sp' AS col_b, CAST(count(*) FILTER (WHERE parch IS NOT NULL AND NOT isnan(CAST(parch AS DOUBLE)) AND sib_sp IS NOT NULL AND NOT isnan(CAST(sib_sp AS DOUBLE))) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE parch IS NOT NULL AND NOT isnan(CAST(parch AS DOUBLE)) AND sib_sp IS NOT NULL AND NOT isnan(CAST(sib_sp AS DOUBLE))) >= 2 AND stddev_pop(parch) FILTER (WHERE parch IS NOT NULL AND NOT isnan(CAST(parch AS DOUBLE)) AND sib_sp IS NOT NULL AND NOT isnan(CAST(sib_sp AS DOUBLE))) > 0 AND stddev_pop(sib_sp) FILTER (WHERE parch IS NOT NULL AND NOT isnan(CAST(parch AS DOUBLE)) AND sib_sp IS NOT NULL AND NOT isnan(CAST(sib_sp AS DOUBLE))) > 0 THEN greatest(-1.0, least(1.0, covar_pop(parch, sib_sp) FILTER (WHERE parch IS NOT NULL AND NOT isnan(CAST(parch AS DOUBLE)) AND sib_sp IS NOT NULL AND NOT isnan(CAST(sib_sp AS DOUBLE))) / (stddev_pop(parch) FILTER (WHERE parch IS NOT NULL AND NOT isnan(CAST(parch AS DOUBLE)) AND sib_sp IS NOT NULL AND NOT isnan(CAST(sib_sp AS DOUBLE))) * stddev_pop(sib_sp) FILTER (WHERE parch IS NOT NULL AND NOT isnan(CAST(parch AS DOUBLE)) AND sib_sp IS NOT NULL AND NOT isnan(CAST(sib_sp AS DOUBLE)))))) END AS r FROM passengers
UNION ALL
SELECT 'parch' AS col_a, 'parch' AS col_b, CAST(count(*) FILTER (WHERE parch IS NOT NULL AND NOT isnan(CAST(parch AS DOUBLE)) AND parch IS NOT NULL AND NOT isnan(CAST(parch AS DOUBLE))) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE parch IS NOT NULL AND NOT isnan(CAST(parch AS DOUBLE)) AND parch IS NOT NULL AND NOT isnan(CAST(parch AS DOUBLE))) >= 2 AND stddev_pop(parch) FILTER (WHERE parch IS NOT NULL AND NOT isnan(CAST(parch AS DOUBLE)) AND parch IS NOT NULL AND NOT isnan(CAST(parch AS DOUBLE))) > 0 THEN 1.0 END AS r FROM passengers
UNION ALL
SELECT 'parch' AS col_a, 'fare' AS col_b, CAST(count(*) FILTER (WHERE parch IS NOT NULL AND NOT isnan(CAST(parch AS DOUBLE)) AND fare IS NOT NULL AND NOT isnan(CAST(fare AS DOUBLE))) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE parch IS NOT NULL AND NOT isnan(CAST(parch AS DOUBLE)) AND fare IS NOT NULL AND NOT isnan(CAST(fare AS DOUBLE))) >= 2 AND stddev_pop(parch) FILTER (WHERE parch IS NOT NULL AND NOT isnan(CAST(parch AS DOUBLE)) AND fare IS NOT NULL AND NOT isnan(CAST(fare AS DOUBLE))) > 0 AND stddev_pop(fare) FILTER (WHERE parch IS NOT NULL AND NOT isnan(CAST(parch AS DOUBLE)) AND fare IS NOT NULL AND NOT isnan(CAST(fare AS DOUBLE))) > 0 THEN greatest(-1.0, least(1.0, covar_pop(parch, fare) FILTER (WHERE parch IS NOT NULL AND NOT isnan(CAST(parch AS DOUBLE)) AND fare IS NOT NULL AND NOT isnan(CAST(fare AS DOUBLE))) / (stddev_pop(parch) FILTER (WHERE parch IS NOT NULL AND NOT isnan(CAST(parch AS DOUBLE)) AND fare IS NOT NULL AND NOT isnan(CAST(fare AS DOUBLE))) * stddev_pop(fare) FILTER (WHERE parch IS NOT NULL AND NOT isnan(CAST(parch AS DOUBLE)) AND fare IS NOT NULL AND NOT isnan(CAST(fare AS DOUBLE)))))) END AS r FROM passengers
UNION ALL
SELECT 'fare' AS col_a, 'survived' AS col_b, CAST(count(*) FILTER (WHERE fare IS NOT NULL AND NOT isnan(CAST(fare AS DOUBLE)) AND survived IS NOT NULL AND NOT isnan(CAST(survived AS DOUBLE))) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE fare IS NOT NULL AND NOT isnan(CAST(fare AS DOUBLE)) AND survived IS NOT NULL AND NOT isnan(CAST(survived AS DOUBLE))) >= 2 AND stddev_pop(fare) FILTER (WHERE fare IS NOT NULL AND NOT isnan(CAST(fare AS DOUBLE)) AND survived IS NOT NULL AND NOT isnan(CAST(survived AS DOUBLE))) > 0 AND stddev_pop(survived) FILTER (WHERE fare IS NOT NULL AND NOT isnan(CAST(fare AS DOUBLE)) AND survived IS NOT NULL AND NOT isnan(CAST(survived AS DOUBLE))) > 0 THEN greatest(-1.0, least(1.0, covar_pop(fare, survived) FILTER (WHERE fare IS NOT NULL AND NOT isnan(CAST(fare AS DOUBLE)) AND survived IS NOT NULL AND NOT isnan(CAST(survived AS DOUBLE))) / (stddev_pop(fare) FILTER (WHERE fare IS NOT NULL AND NOT isnan(CAST(fare AS DOUBLE)) AND survived IS NOT NULL AND NOT isnan(CAST(survived AS DOUBLE))) * stddev_pop(survived) FILTER (WHERE fare IS NOT NULL AND NOT isnan(CAST(fare AS DOUBLE)) AND survived IS NOT NULL AND NOT isnan(CAST(survived AS DOUBLE)))))) END AS r FROM passengers
UNION ALL
SELECT 'fare' AS col_a, 'pclass' AS col_b, CAST(count(*) FILTER (WHERE fare IS NOT NULL AND NOT isnan(CAST(fare AS DOUBLE)) AND pclass IS NOT NULL AND NOT isnan(CAST(pclass AS DOUBLE))) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE fare IS NOT NULL AND NOT isnan(CAST(fare AS DOUBLE)) AND pclass IS NOT NULL AND NOT isnan(CAST(pclass AS DOUBLE))) >= 2 AND stddev_pop(fare) FILTER (WHERE fare IS NOT NULL AND NOT isnan(CAST(fare AS DOUBLE)) AND pclass IS NOT NULL AND NOT isnan(CAST(pclass AS DOUBLE))) > 0 AND stddev_pop(pclass) FILTER (WHERE fare IS NOT NULL AND NOT isnan(CAST(fare AS DOUBLE)) AND pclass IS NOT NULL AND NOT isnan(CAST(pclass AS DOUBLE))) > 0 THEN greatest(-1.0, least(1.0, covar_pop(fare, pclass) FILTER (WHERE fare IS NOT NULL AND NOT isnan(CAST(fare AS DOUBLE)) AND pclass IS NOT NULL AND NOT isnan(CAST(pclass AS DOUBLE))) / (stddev_pop(fare) FILTER (WHERE fare IS NOT NULL AND NOT isnan(CAST(fare AS DOUBLE)) AND pclass IS NOT NULL AND NOT isnan(CAST(pclass AS DOUBLE))) * stddev_pop(pclass) FILTER (WHERE fare IS NOT NULL AND NOT isnan(CAST(fare AS DOUBLE)) AND pclass IS NOT NULL AND NOT isnan(CAST(pclass AS DOUBLE)))))) END AS r FROM passengers
UNION ALL
SELECT 'fare' AS col_a, 'age' AS col_b, CAST(count(*) FILTER (WHERE fare IS NOT NULL AND NOT isnan(CAST(fare AS DOUBLE)) AND age IS NOT NULL AND NOT isnan(CAST(age AS DOUBLE))) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE fare IS NOT NULL AND NOT isnan(CAST(fare AS DOUBLE)) AND age IS NOT NULL AND NOT isnan(CAST(age AS DOUBLE))) >= 2 AND stddev_pop(fare) FILTER (WHERE fare IS NOT NULL AND NOT isnan(CAST(fare AS DOUBLE)) AND age IS NOT NULL AND NOT isnan(CAST(age AS DOUBLE))) > 0 AND stddev_pop(age) FILTER (WHERE fare IS NOT NULL AND NOT isnan(CAST(fare AS DOUBLE)) AND age IS NOT NULL AND NOT isnan(CAST(age AS DOUBLE))) > 0 THEN greatest(-1.0, least(1.0, covar_pop(fare, age) FILTER (WHERE fare IS NOT NULL AND NOT isnan(CAST(fare AS DOUBLE)) AND age IS NOT NULL AND NOT isnan(CAST(age AS DOUBLE))) / (stddev_pop(fare) FILTER (WHERE fare IS NOT NULL AND NOT isnan(CAST(fare AS DOUBLE)) AND age IS NOT NULL AND NOT isnan(CAST(age AS DOUBLE))) * stddev_pop(age) FILTER (WHERE fare IS NOT NULL AND NOT isnan(CAST(fare AS DOUBLE)) AND age IS NOT NULL AND NOT isnan(CAST(age AS DOUBLE)))))) END AS r FROM passengers
UNION ALL
SELECT 'fare' AS col_a, 'sib_sp' AS col_b, CAST(count(*) FILTER (WHERE fare IS NOT NULL AND NOT isnan(CAST(fare AS DOUBLE)) AND sib_sp IS NOT NULL AND NOT isnan(CAST(sib_sp AS DOUBLE))) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE fare IS NOT NULL AND NOT isnan(CAST(fare AS DOUBLE)) AND sib_sp IS NOT NULL AND NOT isnan(CAST(sib_sp AS DOUBLE))) >= 2 AND stddev_pop(fare) FILTER (WHERE fare IS NOT NULL AND NOT isnan(CAST(fare AS DOUBLE)) AND sib_sp IS NOT NULL AND NOT isnan(CAST(sib_sp AS DOUBLE))) > 0 AND stddev_pop(sib_sp) FILTER (WHERE fare IS NOT NULL AND NOT isnan(CAST(fare AS DOUBLE)) AND sib_sp IS NOT NULL AND NOT isnan(CAST(sib_sp AS DOUBLE))) > 0 THEN greatest(-1.0, least(1.0, covar_pop(fare, sib_sp) FILTER (WHERE fare IS NOT NULL AND NOT isnan(CAST(fare AS DOUBLE)) AND sib_sp IS NOT NULL AND NOT isnan(CAST(sib_sp AS DOUBLE))) / (stddev_pop(fare) FILTER (WHERE fare IS NOT NULL AND NOT isnan(CAST(fare AS DOUBLE)) AND sib_sp IS NOT NULL AND NOT isnan(CAST(sib_sp AS DOUBLE))) * stddev_pop(sib_sp) FILTER (WHERE fare IS NOT NULL AND NOT isnan(CAST(fare AS DOUBLE)) AND sib_sp IS NOT NULL AND NOT isnan(CAST(sib_sp AS DOUBLE)))))) END AS r FROM passengers
UNION ALL
SELECT 'fare' AS col_a, 'parch' AS col_b, CAST(count(*) FILTER (WHERE fare IS NOT NULL AND NOT isnan(CAST(fare AS DOUBLE)) AND parch IS NOT NULL AND NOT isnan(CAST(parch AS DOUBLE))) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE fare IS NOT NULL AND NOT isnan(CAST(fare AS DOUBLE)) AND parch IS NOT NULL AND NOT isnan(CAST(parch AS DOUBLE))) >= 2 AND stddev_pop(fare) FILTER (WHERE fare IS NOT NULL AND NOT isnan(CAST(fare AS DOUBLE)) AND parch IS NOT NULL AND NOT isnan(CAST(parch AS DOUBLE))) > 0 AND stddev_pop(parch) FILTER (WHERE fare IS NOT NULL AND NOT isnan(CAST(fare AS DOUBLE)) AND parch IS NOT NULL AND NOT isnan(CAST(parch AS DOUBLE))) > 0 THEN greatest(-1.0, least(1.0, covar_pop(fare, parch) FILTER (WHERE fare IS NOT NULL AND NOT isnan(CAST(fare AS DOUBLE)) AND parch IS NOT NULL AND NOT isnan(CAST(parch AS DOUBLE))) / (stddev_pop(fare) FILTER (WHERE fare IS NOT NULL AND NOT isnan(CAST(fare AS DOUBLE)) AND parch IS NOT NULL AND NOT isnan(CAST(parch AS DOUBLE))) * stddev_pop(parch) FILTER (WHERE fare IS NOT NULL AND NOT isnan(CAST(fare AS DOUBLE)) AND parch IS NOT NULL AND NOT isnan(CAST(parch AS DOUBLE)))))) END AS r FROM passengers
UNION ALL
SELECT 'fare' AS col_a, 'fare' AS col_b, CAST(count(*) FILTER (WHERE fare IS NOT NULL AND NOT isnan(CAST(fare AS DOUBLE)) AND fare IS NOT NULL AND NOT isnan(CAST(fare AS DOUBLE))) AS BIGINT) AS n, CASE WHEN count(*) FILTER (WHERE fare IS NOT NULL AND NOT isnan(CAST(fare AS DOUBLE)) AND fare IS NOT NULL AND NOT isnan(CAST(fare AS DOUBLE))) >= 2 AND stddev_pop(fare) FILTER (WHERE fare IS NOT NULL AND NOT isnan(CAST(fare AS DOUBLE)) AND fare IS NOT NULL AND NOT isnan(CAST(fare AS DOUBLE))) > 0 THEN 1.0 END AS r FROM passengers
