WITH clean AS (
  SELECT *
  FROM trip_records
  WHERE pickup_ts IS NOT NULL AND dropoff_ts IS NOT NULL AND pu_location_id IS NOT NULL
    AND do_location_id IS NOT NULL AND payment_type IS NOT NULL AND fare_amount IS NOT NULL
    AND tip_amount IS NOT NULL AND tolls_amount IS NOT NULL AND total_amount IS NOT NULL
    AND passenger_count IS NOT NULL
    AND pickup_ts >= TIMESTAMP '2021-12-01 00:00:00' AND pickup_ts < TIMESTAMP '2022-03-01 00:00:00'
    AND dropoff_ts >= TIMESTAMP '2021-12-01 00:00:00' AND dropoff_ts < TIMESTAMP '2022-03-01 00:00:00'
),
months AS (SELECT date_trunc('month', dropoff_ts) AS p FROM clean WHERE payment_type = 1 GROUP BY 1),
days AS (SELECT date_trunc('day', dropoff_ts) AS p FROM clean GROUP BY 1),
hours AS (SELECT date_trunc('hour', pickup_ts) AS p FROM clean GROUP BY 1),
tied AS (
  SELECT date_trunc('hour', pickup_ts) AS p, payment_type, count(*) AS n FROM clean GROUP BY 1, 2
  QUALIFY rank() OVER (PARTITION BY p ORDER BY n DESC) = 1
),
periods AS (
  SELECT 'monthly_tip_ratio' AS report, p FROM months
  UNION ALL SELECT 'monthly_tip_ratio_sql', p FROM months
  UNION ALL SELECT 'hourly_zone_profile', p FROM hours
  UNION ALL SELECT 'hourly_zone_profile_sql', p FROM tied
  UNION ALL SELECT 'daily_top_destinations', p FROM days
  UNION ALL SELECT 'daily_top_destinations_sql', p FROM days
)
SELECT report, output, count(*) AS "rows", CAST(min(p) AS TIMESTAMP) AS first_period, CAST(max(p) AS TIMESTAMP) AS last_period
FROM periods CROSS JOIN (VALUES ('lines'), ('report'), ('documents')) outputs(output)
GROUP BY report, output
