-- Survivors by every subset of sex, class and port, counting each passenger once.
WITH newest AS (
  SELECT * FROM passengers QUALIFY row_number() OVER (PARTITION BY passenger_id ORDER BY loaded_at DESC) = 1
),
tidy AS (
  SELECT survived, pclass, lower(trim(embarked)) AS embarked,
         CASE lower(trim(sex)) WHEN 'm' THEN 'male' WHEN 'f' THEN 'female' ELSE lower(trim(sex)) END AS sex
  FROM newest WHERE survived IS NOT NULL
)
SELECT concat_ws(',',
         CASE WHEN grouping(sex) = 0 THEN 'sex' END, CASE WHEN grouping(pclass) = 0 THEN 'pclass' END,
         CASE WHEN grouping(embarked) = 0 THEN 'embarked' END) AS grouped_by,
       sex, pclass, embarked, count(*) AS n, count(*) FILTER (survived = 1) AS n_survived,
       count(*) FILTER (survived = 1) / count(*) AS rate
FROM tidy GROUP BY CUBE (sex, pclass, embarked) HAVING count(*) > 0
