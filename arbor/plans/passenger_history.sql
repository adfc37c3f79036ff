-- Versions of every passenger's record with the columns that changed.
WITH once AS (
  SELECT * FROM passengers QUALIFY row_number() OVER (PARTITION BY passenger_id, loaded_at) = 1
),
versions AS (
  SELECT *, row_number() OVER w AS version, lead(loaded_at) OVER w AS valid_to, concat_ws(',',
         CASE WHEN survived IS DISTINCT FROM lag(survived) OVER w THEN 'survived' END,
         CASE WHEN pclass IS DISTINCT FROM lag(pclass) OVER w THEN 'pclass' END,
         CASE WHEN name IS DISTINCT FROM lag(name) OVER w THEN 'name' END,
         CASE WHEN sex IS DISTINCT FROM lag(sex) OVER w THEN 'sex' END,
         CASE WHEN age IS DISTINCT FROM lag(age) OVER w THEN 'age' END,
         CASE WHEN sib_sp IS DISTINCT FROM lag(sib_sp) OVER w THEN 'sib_sp' END,
         CASE WHEN parch IS DISTINCT FROM lag(parch) OVER w THEN 'parch' END,
         CASE WHEN ticket IS DISTINCT FROM lag(ticket) OVER w THEN 'ticket' END,
         CASE WHEN fare IS DISTINCT FROM lag(fare) OVER w THEN 'fare' END,
         CASE WHEN cabin IS DISTINCT FROM lag(cabin) OVER w THEN 'cabin' END,
         CASE WHEN embarked IS DISTINCT FROM lag(embarked) OVER w THEN 'embarked' END,
         CASE WHEN voyage_id IS DISTINCT FROM lag(voyage_id) OVER w THEN 'voyage_id' END,
         CASE WHEN booked_at IS DISTINCT FROM lag(booked_at) OVER w THEN 'booked_at' END) AS differs
  FROM once WINDOW w AS (PARTITION BY passenger_id ORDER BY loaded_at)
)
SELECT passenger_id, version, loaded_at AS valid_from, valid_to,
       CASE WHEN version > 1 THEN differs END AS changed,
       survived, pclass, name, sex, age, sib_sp, parch, ticket, fare, cabin, embarked, voyage_id, booked_at
FROM versions
