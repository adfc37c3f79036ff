-- Key, label and the seven features of every passenger row.
SELECT passenger_id, loaded_at, survived AS label, pclass, sex, age, sib_sp, parch, fare, embarked
FROM passengers
