-- The newest record of every passenger and how many there are.
SELECT *, count(*) OVER (PARTITION BY passenger_id) AS n_records FROM passengers
QUALIFY row_number() OVER (PARTITION BY passenger_id ORDER BY loaded_at DESC) = 1
