-- Day of month, hour and weekday (Monday = 0) of epoch seconds as a naive timestamp.
SELECT row_id,
       CAST(dayofmonth(DATE '1970-01-01' + CAST(floor(time / 86400) AS INTEGER)) AS INTEGER) AS day,
       CAST(floor(((time % 86400) + 86400) % 86400 / 3600) AS INTEGER) AS hour,
       CAST(isodow(DATE '1970-01-01' + CAST(floor(time / 86400) AS INTEGER)) - 1 AS INTEGER) AS weekday
FROM checkins
