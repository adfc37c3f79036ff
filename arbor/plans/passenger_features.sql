-- One model-ready row per passenger.
WITH newest AS (
  SELECT * FROM passengers QUALIFY row_number() OVER (PARTITION BY passenger_id ORDER BY loaded_at DESC) = 1
),
tidy AS (
  SELECT *, nullif(trim(regexp_extract(name, '^[^,]*,([^.]*)[.]', 1)), '') AS title,
         CASE WHEN NOT isnan(age) THEN age END AS known
  FROM newest
)
SELECT passenger_id, survived AS label, pclass,
       CASE WHEN lower(trim(sex)) IN ('m', 'male') THEN 'male' WHEN lower(trim(sex)) IN ('f', 'female') THEN 'female' END AS sex,
       CASE WHEN upper(trim(embarked)) IN ('S', 'C', 'Q') THEN upper(trim(embarked)) END AS embarked,
       title, known IS NOT NULL AS age_known,
       coalesce(known, avg(known) OVER (PARTITION BY title), avg(known) OVER ()) AS age,
       sib_sp + parch + 1 AS family_size, count(*) OVER (PARTITION BY ticket) AS group_size,
       CASE WHEN NOT isnan(fare) THEN fare END AS fare, nullif(left(ltrim(cabin), 1), '') AS deck
FROM tidy
