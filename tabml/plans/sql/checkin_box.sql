-- Check-ins strictly inside the block 1.0 < x < 1.25, 2.5 < y < 2.75.
SELECT row_id, x, y, accuracy, time, place_id FROM checkins
WHERE x > 1.0 AND x < 1.25 AND y > 2.5 AND y < 2.75
