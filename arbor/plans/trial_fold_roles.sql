-- Role of every trial in each of the 100 folds.
WITH ranked AS (
    SELECT trial_id, row_number() OVER (ORDER BY trial_id) - 1 AS r, count(*) OVER () AS n FROM scale_trials
), parts AS (
    SELECT trial_id, r, n // 100 AS q, n % 100 AS m FROM ranked
), folds AS (
    SELECT trial_id,
           CAST(CASE WHEN r < m * (q + 1) THEN r // (q + 1) ELSE m + (r - m * (q + 1)) // q END AS INTEGER) AS fold
    FROM parts
)
SELECT CAST(f.fold AS INTEGER) AS fold, t.trial_id,
       CASE WHEN t.fold = f.fold THEN 'test' ELSE 'train' END AS role
FROM folds t JOIN range(100) f(fold) ON true
