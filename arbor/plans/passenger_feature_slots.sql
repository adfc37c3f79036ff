-- Assembled feature vector of every usable clean row, slot by slot.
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
), ks AS (
    SELECT max(CASE WHEN column_name = 'sex' THEN k END) AS k_sex, max(CASE WHEN column_name = 'embarked' THEN k END) AS k_emb
    FROM (SELECT column_name, count(*) AS k FROM codes GROUP BY column_name) x
), coded AS (
    SELECT s.*, cs.code AS sex_code, ce.code AS emb_code
    FROM split s
    JOIN codes cs ON cs.column_name = 'sex' AND cs.value = s.sex
    JOIN codes ce ON ce.column_name = 'embarked' AND ce.value = s.embarked
)
SELECT passenger_id, loaded_at, 0 AS slot, CAST(pclass AS DOUBLE) AS value FROM coded
UNION ALL
SELECT passenger_id, loaded_at, CAST(1 + g.j AS INTEGER), CASE WHEN sex_code = g.j THEN 1.0 ELSE 0.0 END
FROM coded JOIN ks ON true JOIN range(0, 1000) g(j) ON g.j < ks.k_sex - 1
UNION ALL
SELECT passenger_id, loaded_at, CAST(ks.k_sex AS INTEGER), age FROM coded JOIN ks ON true
UNION ALL
SELECT passenger_id, loaded_at, CAST(ks.k_sex + 1 AS INTEGER), CAST(sib_sp AS DOUBLE) FROM coded JOIN ks ON true
UNION ALL
SELECT passenger_id, loaded_at, CAST(ks.k_sex + 2 AS INTEGER), CAST(parch AS DOUBLE) FROM coded JOIN ks ON true
UNION ALL
SELECT passenger_id, loaded_at, CAST(ks.k_sex + 3 AS INTEGER), fare FROM coded JOIN ks ON true
UNION ALL
SELECT passenger_id, loaded_at, CAST(ks.k_sex + 4 + g.j AS INTEGER), CASE WHEN emb_code = g.j THEN 1.0 ELSE 0.0 END
FROM coded JOIN ks ON true JOIN range(0, 1000) g(j) ON g.j < ks.k_emb - 1
