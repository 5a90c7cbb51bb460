WITH r AS (SELECT file_month, strftime(pickup_ts, '%Y-%m') AS pickup_month FROM trip_records)
SELECT file_month, pickup_month, count(*) AS rows,
       CAST(substr(file_month, 1, 4) AS BIGINT) * 12 + CAST(substr(file_month, 6, 2) AS BIGINT)
       - (CAST(substr(pickup_month, 1, 4) AS BIGINT) * 12 + CAST(substr(pickup_month, 6, 2) AS BIGINT)) AS months_late
FROM r WHERE file_month <> pickup_month
GROUP BY 1, 2 ORDER BY 1, 2
