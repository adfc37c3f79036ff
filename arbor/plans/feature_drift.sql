-- Population stability index of each feature and month against the records booked before 2026.
WITH base AS (SELECT * FROM passengers WHERE booked_at < TIMESTAMP '2026-01-01'),
ages AS (SELECT age AS v, 10 * count(*) OVER (ORDER BY age) AS upto, count(*) OVER () AS n FROM base WHERE age IS NOT NULL AND NOT isnan(age)),
fares AS (SELECT fare AS v, 10 * count(*) OVER (ORDER BY fare) AS upto, count(*) OVER () AS n FROM base WHERE fare IS NOT NULL AND NOT isnan(fare)),
cuts AS (
  SELECT 'age' AS feature, k, min(v) AS cut FROM ages, range(1, 10) r(k) WHERE upto >= k * n GROUP BY k
  UNION ALL SELECT 'fare', k, min(v) FROM fares, range(1, 10) r(k) WHERE upto >= k * n GROUP BY k
),
cells AS (
  SELECT booked_at, unnest(['survived', 'pclass', 'sex', 'sib_sp', 'parch', 'embarked']) AS feature,
         unnest([survived::varchar, pclass::varchar, sex, sib_sp::varchar, parch::varchar, embarked]) AS bin
  FROM passengers
  UNION ALL
  SELECT booked_at, 'age', CASE WHEN NOT isnan(age) THEN (SELECT count(*) FROM cuts WHERE feature = 'age' AND cut < age)::varchar END FROM passengers
  UNION ALL
  SELECT booked_at, 'fare', CASE WHEN NOT isnan(fare) THEN (SELECT count(*) FROM cuts WHERE feature = 'fare' AND cut < fare)::varchar END FROM passengers
),
counted AS (
  SELECT CASE WHEN booked_at >= TIMESTAMP '2026-01-01' THEN date_trunc('month', booked_at)::date END AS month,
         feature, coalesce(bin, '(none)') AS bin, count(*) AS n
  FROM cells GROUP BY ALL
),
months AS (SELECT DISTINCT month FROM counted WHERE month IS NOT NULL),
bins AS (
  SELECT m.month, c.feature, c.bin FROM months m, counted c WHERE c.month IS NULL
  UNION SELECT month, feature, bin FROM counted WHERE month IS NOT NULL
),
both_sides AS (
  SELECT b.month, b.feature, coalesce(o.n, 0) AS old, coalesce(c.n, 0) AS new
  FROM bins b LEFT JOIN counted o ON o.month IS NULL AND o.feature = b.feature AND o.bin = b.bin
  LEFT JOIN counted c ON c.month = b.month AND c.feature = b.feature AND c.bin = b.bin
),
shares AS (
  SELECT month, feature, new, (old + 0.5) / (sum(old) OVER w + count(*) OVER w / 2) AS p,
         (new + 0.5) / (sum(new) OVER w + count(*) OVER w / 2) AS q
  FROM both_sides WINDOW w AS (PARTITION BY month, feature)
)
SELECT month, feature, sum(new)::bigint AS n, sum((q - p) * ln(q / p)) AS psi FROM shares GROUP BY month, feature
