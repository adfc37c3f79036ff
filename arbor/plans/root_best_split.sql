-- The best root test: largest gain rounded to 12 places, then later feature, then larger threshold.
WITH t AS (
    SELECT * FROM scale_trials WHERE left_weight IS NOT NULL AND left_distance IS NOT NULL AND right_weight IS NOT NULL AND right_distance IS NOT NULL
), long AS (
    SELECT 'left_weight' AS feature, 0 AS fpos, CAST(left_weight AS DOUBLE) AS v, label FROM t
    UNION ALL
    SELECT 'left_distance' AS feature, 1 AS fpos, CAST(left_distance AS DOUBLE) AS v, label FROM t
    UNION ALL
    SELECT 'right_weight' AS feature, 2 AS fpos, CAST(right_weight AS DOUBLE) AS v, label FROM t
    UNION ALL
    SELECT 'right_distance' AS feature, 3 AS fpos, CAST(right_distance AS DOUBLE) AS v, label FROM t
), cand AS (
    SELECT DISTINCT feature, fpos, v AS threshold FROM long
), per_class AS (
    SELECT c.feature, c.fpos, c.threshold, l.label,
           sum(CASE WHEN l.v >= c.threshold THEN 1 ELSE 0 END) AS kt,
           sum(CASE WHEN l.v < c.threshold THEN 1 ELSE 0 END) AS kf
    FROM cand c JOIN long l ON l.feature = c.feature
    GROUP BY ALL
), sides AS (
    SELECT feature, fpos, threshold,
           CAST(sum(kt) AS DOUBLE) AS nt, CAST(sum(kf) AS DOUBLE) AS nf,
           CAST(sum(kt * kt) AS DOUBLE) AS st, CAST(sum(kf * kf) AS DOUBLE) AS sf
    FROM per_class GROUP BY ALL
), root AS (
    SELECT CAST(sum(k) AS DOUBLE) AS n, CAST(sum(k * k) AS DOUBLE) AS s
    FROM (SELECT label, count(*) AS k FROM t GROUP BY label) x
), gains AS (
    SELECT feature, fpos, threshold, nt, nf,
           (1 - root.s / (root.n * root.n)) - (nt / root.n) * (1 - st / (nt * nt)) - (nf / root.n) * (1 - sf / (nf * nf)) AS gain
    FROM sides JOIN root ON true
    WHERE nt > 0 AND nf > 0
)
SELECT feature, CAST(threshold AS INTEGER) AS threshold, gain, CAST(nt AS BIGINT) AS n_true
FROM gains
ORDER BY round(gain, 12) DESC, fpos DESC, threshold DESC
LIMIT 1
