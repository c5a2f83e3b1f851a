-- Page views and distinct pages per user and calendar month of well-formed click times.
SELECT uid, substr(click_time, 1, 7) AS month, CAST(count(*) AS BIGINT) AS clicks,
       CAST(count(DISTINCT pid) AS BIGINT) AS pages
FROM page_clicks
WHERE regexp_full_match(click_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
GROUP BY uid, substr(click_time, 1, 7)
