-- Check-in numbers rescaled onto [0, 1] by their extremes; a constant column gives 0.
WITH s AS (SELECT min(x) lx, max(x) hx, min(y) ly, max(y) hy, min(accuracy) la, max(accuracy) ha,
                  min(time) lt, max(time) ht FROM checkins)
SELECT row_id,
       CASE WHEN hx = lx THEN 0.0 ELSE (x - lx) / (hx - lx) END AS x,
       CASE WHEN hy = ly THEN 0.0 ELSE (y - ly) / (hy - ly) END AS y,
       CASE WHEN ha = la THEN 0.0 ELSE (accuracy - la) / (ha - la) END AS accuracy,
       CASE WHEN ht = lt THEN 0.0 ELSE CAST(time - lt AS DOUBLE) / (ht - lt) END AS time
FROM checkins, s
