-- Trials per label with its share of all trials and the total.
SELECT label,
       CAST(count(*) AS BIGINT) AS n,
       CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM scale_trials) AS share,
       CAST((SELECT count(*) FROM scale_trials) AS BIGINT) AS total
FROM scale_trials
GROUP BY label
