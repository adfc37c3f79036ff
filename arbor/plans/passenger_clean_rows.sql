-- Passenger rows complete in the label and the seven features.
WITH clean AS (
    SELECT passenger_id, loaded_at, survived AS label, pclass, sex, age, sib_sp, parch, fare, embarked
    FROM passengers
    WHERE survived IS NOT NULL AND pclass IS NOT NULL AND sex IS NOT NULL AND age IS NOT NULL
      AND sib_sp IS NOT NULL AND parch IS NOT NULL AND fare IS NOT NULL AND embarked IS NOT NULL
      AND NOT isnan(fare) AND NOT isnan(age)
)
SELECT * FROM clean
