-- Node table of the exact Gini tree on the training trials, grown to depth 3.
WITH train AS MATERIALIZED (
    SELECT CAST(left_weight AS DOUBLE) AS left_weight, CAST(left_distance AS DOUBLE) AS left_distance, CAST(right_weight AS DOUBLE) AS right_weight, CAST(right_distance AS DOUBLE) AS right_distance, label
    FROM scale_trials
    WHERE left_weight IS NOT NULL AND left_distance IS NOT NULL AND right_weight IS NOT NULL AND right_distance IS NOT NULL
      AND CAST('0x' || substr(md5('12345:' || CAST(trial_id AS VARCHAR)), 1, 8) AS BIGINT) / 4294967296.0 < 0.7
), rows0 AS MATERIALIZED (
    SELECT '' AS node, * FROM train
)
, stats0 AS MATERIALIZED (
    SELECT node, count(*) AS n,
           count(*) FILTER (WHERE label = 'B') AS n_b, count(*) FILTER (WHERE label = 'L') AS n_l,
           count(*) FILTER (WHERE label = 'R') AS n_r
    FROM rows0 GROUP BY node
)
, long0 AS MATERIALIZED (
    SELECT * FROM (SELECT node, 0 AS fpos, 'left_weight' AS feature, left_weight AS v, label FROM rows0
        UNION ALL SELECT node, 1 AS fpos, 'left_distance' AS feature, left_distance AS v, label FROM rows0
        UNION ALL SELECT node, 2 AS fpos, 'right_weight' AS feature, right_weight AS v, label FROM rows0
        UNION ALL SELECT node, 3 AS fpos, 'right_distance' AS feature, right_distance AS v, label FROM rows0) x
), cand0 AS (
    SELECT DISTINCT node, fpos, feature, v AS t FROM long0
), sides0 AS (
    SELECT c.node, c.fpos, c.feature, c.t,
           count(*) FILTER (WHERE l.v >= c.t) AS nt,
           count(*) FILTER (WHERE l.v >= c.t AND l.label = 'B') AS tb,
           count(*) FILTER (WHERE l.v >= c.t AND l.label = 'L') AS tl,
           count(*) FILTER (WHERE l.v >= c.t AND l.label = 'R') AS tr
    FROM cand0 c JOIN long0 l ON l.node = c.node AND l.fpos = c.fpos
    GROUP BY ALL
), gains0 AS (
    SELECT s.node, s.fpos, s.feature, s.t,
           (1 - ((st.n_b / st.n) ^ 2 + (st.n_l / st.n) ^ 2 + (st.n_r / st.n) ^ 2))
           - (s.nt / st.n) * (1 - ((s.tb / s.nt) ^ 2 + (s.tl / s.nt) ^ 2 + (s.tr / s.nt) ^ 2))
           - ((st.n - s.nt) / st.n) * (1 - (((st.n_b - s.tb) / (st.n - s.nt)) ^ 2 + ((st.n_l - s.tl) / (st.n - s.nt)) ^ 2
                                           + ((st.n_r - s.tr) / (st.n - s.nt)) ^ 2)) AS gain
    FROM sides0 s JOIN stats0 st ON st.node = s.node
    WHERE s.nt > 0 AND s.nt < st.n
), best0 AS MATERIALIZED (
    SELECT node, fpos, feature, t, gain FROM (
        SELECT *, row_number() OVER (PARTITION BY node ORDER BY round(gain, 12) DESC, fpos DESC, t DESC) AS k FROM gains0
    ) x WHERE k = 1 AND round(gain, 12) > 0
), rows1 AS MATERIALIZED (
    SELECT r.node || CASE WHEN (CASE b.fpos WHEN 0 THEN r.left_weight WHEN 1 THEN r.left_distance WHEN 2 THEN r.right_weight WHEN 3 THEN r.right_distance END) >= b.t THEN 'T' ELSE 'F' END AS node,
           r.left_weight, r.left_distance, r.right_weight, r.right_distance, r.label
    FROM rows0 r JOIN best0 b ON b.node = r.node
)
, stats1 AS MATERIALIZED (
    SELECT node, count(*) AS n,
           count(*) FILTER (WHERE label = 'B') AS n_b, count(*) FILTER (WHERE label = 'L') AS n_l,
           count(*) FILTER (WHERE label = 'R') AS n_r
    FROM rows1 GROUP BY node
)
, long1 AS MATERIALIZED (
    SELECT * FROM (SELECT node, 0 AS fpos, 'left_weight' AS feature, left_weight AS v, label FROM rows1
        UNION ALL SELECT node, 1 AS fpos, 'left_distance' AS feature, left_distance AS v, label FROM rows1
        UNION ALL SELECT node, 2 AS fpos, 'right_weight' AS feature, right_weight AS v, label FROM rows1
        UNION ALL SELECT node, 3 AS fpos, 'right_distance' AS feature, right_distance AS v, label FROM rows1) x
), cand1 AS (
    SELECT DISTINCT node, fpos, feature, v AS t FROM long1
), sides1 AS (
    SELECT c.node, c.fpos, c.feature, c.t,
           count(*) FILTER (WHERE l.v >= c.t) AS nt,
           count(*) FILTER (WHERE l.v >= c.t AND l.label = 'B') AS tb,
           count(*) FILTER (WHERE l.v >= c.t AND l.label = 'L') AS tl,
           count(*) FILTER (WHERE l.v >= c.t AND l.label = 'R') AS tr
    FROM cand1 c JOIN long1 l ON l.node = c.node AND l.fpos = c.fpos
    GROUP BY ALL
), gains1 AS (
    SELECT s.node, s.fpos, s.feature, s.t,
           (1 - ((st.n_b / st.n) ^ 2 + (st.n_l / st.n) ^ 2 + (st.n_r / st.n) ^ 2))
           - (s.nt / st.n) * (1 - ((s.tb / s.nt) ^ 2 + (s.tl / s.nt) ^ 2 + (s.tr / s.nt) ^ 2))
           - ((st.n - s.nt) / st.n) * (1 - (((st.n_b - s.tb) / (st.n - s.nt)) ^ 2 + ((st.n_l - s.tl) / (st.n - s.nt)) ^ 2
                                           + ((st.n_r - s.tr) / (st.n - s.nt)) ^ 2)) AS gain
    FROM sides1 s JOIN stats1 st ON st.node = s.node
    WHERE s.nt > 0 AND s.nt < st.n
), best1 AS MATERIALIZED (
    SELECT node, fpos, feature, t, gain FROM (
        SELECT *, row_number() OVER (PARTITION BY node ORDER BY round(gain, 12) DESC, fpos DESC, t DESC) AS k FROM gains1
    ) x WHERE k = 1 AND round(gain, 12) > 0
), rows2 AS MATERIALIZED (
    SELECT r.node || CASE WHEN (CASE b.fpos WHEN 0 THEN r.left_weight WHEN 1 THEN r.left_distance WHEN 2 THEN r.right_weight WHEN 3 THEN r.right_distance END) >= b.t THEN 'T' ELSE 'F' END AS node,
           r.left_weight, r.left_distance, r.right_weight, r.right_distance, r.label
    FROM rows1 r JOIN best1 b ON b.node = r.node
)
, stats2 AS MATERIALIZED (
    SELECT node, count(*) AS n,
           count(*) FILTER (WHERE label = 'B') AS n_b, count(*) FILTER (WHERE label = 'L') AS n_l,
           count(*) FILTER (WHERE label = 'R') AS n_r
    FROM rows2 GROUP BY node
)
, long2 AS MATERIALIZED (
    SELECT * FROM (SELECT node, 0 AS fpos, 'left_weight' AS feature, left_weight AS v, label FROM rows2
        UNION ALL SELECT node, 1 AS fpos, 'left_distance' AS feature, left_distance AS v, label FROM rows2
        UNION ALL SELECT node, 2 AS fpos, 'right_weight' AS feature, right_weight AS v, label FROM rows2
        UNION ALL SELECT node, 3 AS fpos, 'right_distance' AS feature, right_distance AS v, label FROM rows2) x
), cand2 AS (
    SELECT DISTINCT node, fpos, feature, v AS t FROM long2
), sides2 AS (
    SELECT c.node, c.fpos, c.feature, c.t,
           count(*) FILTER (WHERE l.v >= c.t) AS nt,
           count(*) FILTER (WHERE l.v >= c.t AND l.label = 'B') AS tb,
           count(*) FILTER (WHERE l.v >= c.t AND l.label = 'L') AS tl,
           count(*) FILTER (WHERE l.v >= c.t AND l.label = 'R') AS tr
    FROM cand2 c JOIN long2 l ON l.node = c.node AND l.fpos = c.fpos
    GROUP BY ALL
), gains2 AS (
    SELECT s.node, s.fpos, s.feature, s.t,
           (1 - ((st.n_b / st.n) ^ 2 + (st.n_l / st.n) ^ 2 + (st.n_r / st.n) ^ 2))
           - (s.nt / st.n) * (1 - ((s.tb / s.nt) ^ 2 + (s.tl / s.nt) ^ 2 + (s.tr / s.nt) ^ 2))
           - ((st.n - s.nt) / st.n) * (1 - (((st.n_b - s.tb) / (st.n - s.nt)) ^ 2 + ((st.n_l - s.tl) / (st.n - s.nt)) ^ 2
                                           + ((st.n_r - s.tr) / (st.n - s.nt)) ^ 2)) AS gain
    FROM sides2 s JOIN stats2 st ON st.node = s.node
    WHERE s.nt > 0 AND s.nt < st.n
), best2 AS MATERIALIZED (
    SELECT node, fpos, feature, t, gain FROM (
        SELECT *, row_number() OVER (PARTITION BY node ORDER BY round(gain, 12) DESC, fpos DESC, t DESC) AS k FROM gains2
    ) x WHERE k = 1 AND round(gain, 12) > 0
), rows3 AS MATERIALIZED (
    SELECT r.node || CASE WHEN (CASE b.fpos WHEN 0 THEN r.left_weight WHEN 1 THEN r.left_distance WHEN 2 THEN r.right_weight WHEN 3 THEN r.right_distance END) >= b.t THEN 'T' ELSE 'F' END AS node,
           r.left_weight, r.left_distance, r.right_weight, r.right_distance, r.label
    FROM rows2 r JOIN best2 b ON b.node = r.node
)
, stats3 AS MATERIALIZED (
    SELECT node, count(*) AS n,
           count(*) FILTER (WHERE label = 'B') AS n_b, count(*) FILTER (WHERE label = 'L') AS n_l,
           count(*) FILTER (WHERE label = 'R') AS n_r
    FROM rows3 GROUP BY node
)
, nodes AS (
    SELECT st.node, 0 AS depth, b.feature, CAST(b.t AS INTEGER) AS threshold, b.gain,
       st.n, st.n_b, st.n_l, st.n_r FROM stats0 st LEFT JOIN best0 b ON b.node = st.node
    UNION ALL
    SELECT st.node, 1 AS depth, b.feature, CAST(b.t AS INTEGER) AS threshold, b.gain,
       st.n, st.n_b, st.n_l, st.n_r FROM stats1 st LEFT JOIN best1 b ON b.node = st.node
    UNION ALL
    SELECT st.node, 2 AS depth, b.feature, CAST(b.t AS INTEGER) AS threshold, b.gain,
       st.n, st.n_b, st.n_l, st.n_r FROM stats2 st LEFT JOIN best2 b ON b.node = st.node
    UNION ALL
    SELECT st.node, 3 AS depth, CAST(NULL AS VARCHAR) AS feature, CAST(NULL AS INTEGER) AS threshold,
       CAST(NULL AS DOUBLE) AS gain, st.n, st.n_b, st.n_l, st.n_r FROM stats3 st
)
SELECT node, depth, feature, threshold, gain, CAST(n AS BIGINT) AS n, CAST(n_b AS BIGINT) AS n_b,
       CAST(n_l AS BIGINT) AS n_l, CAST(n_r AS BIGINT) AS n_r,
       CASE WHEN n_b >= n_l AND n_b >= n_r THEN 'B' WHEN n_l >= n_r THEN 'L' ELSE 'R' END AS prediction
FROM nodes
