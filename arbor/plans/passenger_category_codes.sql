-- Frequency-ranked codes of sex and embarked over clean training rows.
WITH clean AS (
    SELECT passenger_id, loaded_at, survived AS label, pclass, sex, age, sib_sp, parch, fare, embarked
    FROM passengers
    WHERE survived IS NOT NULL AND pclass IS NOT NULL AND sex IS NOT NULL AND age IS NOT NULL
      AND sib_sp IS NOT NULL AND parch IS NOT NULL AND fare IS NOT NULL AND embarked IS NOT NULL
      AND NOT isnan(fare) AND NOT isnan(age)
), split AS (
    SELECT *, CAST('0x' || substr(md5('12345:' || CAST(passenger_id AS VARCHAR)), 1, 8) AS BIGINT) / 4294967296.0 < 0.7 AS train
    FROM clean
), codes AS (
    SELECT column_name, value, CAST(n AS BIGINT) AS n,
           CAST(row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) - 1 AS DOUBLE) AS code
    FROM (
        SELECT column_name, value, count(*) AS n
        FROM (SELECT 'sex' AS column_name, sex AS value FROM split WHERE train
              UNION ALL SELECT 'embarked', embarked FROM split WHERE train) v
        GROUP BY ALL
    ) c
)
SELECT column_name, value, n, code FROM codes
