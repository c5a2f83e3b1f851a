-- Check-ins per place, overall and inside the model block, and whether the place is busy there.
SELECT place_id, CAST(count(*) AS BIGINT) AS checkins,
       CAST(sum(CASE WHEN x > 1.0 AND x < 1.25 AND y > 2.5 AND y < 2.75 THEN 1 ELSE 0 END) AS BIGINT) AS in_box,
       sum(CASE WHEN x > 1.0 AND x < 1.25 AND y > 2.5 AND y < 2.75 THEN 1 ELSE 0 END) > 10 AS busy
FROM checkins GROUP BY place_id
