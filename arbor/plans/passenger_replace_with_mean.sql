-- Clean rows once per numeric feature, that feature set to its mean.
WITH clean AS (
    SELECT passenger_id, loaded_at, survived AS label, pclass, sex, age, sib_sp, parch, fare, embarked
    FROM passengers
    WHERE survived IS NOT NULL AND pclass IS NOT NULL AND sex IS NOT NULL AND age IS NOT NULL
      AND sib_sp IS NOT NULL AND parch IS NOT NULL AND fare IS NOT NULL AND embarked IS NOT NULL
      AND NOT isnan(fare) AND NOT isnan(age)
), means AS (
    SELECT avg(pclass) AS pclass, avg(age) AS age, avg(sib_sp) AS sib_sp, avg(parch) AS parch, avg(fare) AS fare FROM clean
)
SELECT 'pclass' AS feature, c.passenger_id, c.loaded_at, c.label, m.pclass AS pclass, CAST(c.age AS DOUBLE) AS age, CAST(c.sib_sp AS DOUBLE) AS sib_sp, CAST(c.parch AS DOUBLE) AS parch, CAST(c.fare AS DOUBLE) AS fare FROM clean c JOIN means m ON true
UNION ALL
SELECT 'age' AS feature, c.passenger_id, c.loaded_at, c.label, CAST(c.pclass AS DOUBLE) AS pclass, m.age AS age, CAST(c.sib_sp AS DOUBLE) AS sib_sp, CAST(c.parch AS DOUBLE) AS parch, CAST(c.fare AS DOUBLE) AS fare FROM clean c JOIN means m ON true
UNION ALL
SELECT 'sib_sp' AS feature, c.passenger_id, c.loaded_at, c.label, CAST(c.pclass AS DOUBLE) AS pclass, CAST(c.age AS DOUBLE) AS age, m.sib_sp AS sib_sp, CAST(c.parch AS DOUBLE) AS parch, CAST(c.fare AS DOUBLE) AS fare FROM clean c JOIN means m ON true
UNION ALL
SELECT 'parch' AS feature, c.passenger_id, c.loaded_at, c.label, CAST(c.pclass AS DOUBLE) AS pclass, CAST(c.age AS DOUBLE) AS age, CAST(c.sib_sp AS DOUBLE) AS sib_sp, m.parch AS parch, CAST(c.fare AS DOUBLE) AS fare FROM clean c JOIN means m ON true
UNION ALL
SELECT 'fare' AS feature, c.passenger_id, c.loaded_at, c.label, CAST(c.pclass AS DOUBLE) AS pclass, CAST(c.age AS DOUBLE) AS age, CAST(c.sib_sp AS DOUBLE) AS sib_sp, CAST(c.parch AS DOUBLE) AS parch, m.fare AS fare FROM clean c JOIN means m ON true
