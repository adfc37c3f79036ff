-- Side of every distinct passenger from the seeded md5 hash of its key.
SELECT passenger_id, u, CASE WHEN u < 0.7 THEN 'train' ELSE 'test' END AS side
FROM (
    SELECT DISTINCT passenger_id,
           CAST('0x' || substr(md5('12345:' || CAST(passenger_id AS VARCHAR)), 1, 8) AS BIGINT) / 4294967296.0 AS u
    FROM passengers
) p
