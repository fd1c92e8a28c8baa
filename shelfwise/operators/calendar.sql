WITH ${period}
SELECT CAST(unnest(generate_series(CAST(p.s AS DATE), CAST(p.e AS DATE), INTERVAL 1 DAY)) AS DATE) AS day
FROM p
