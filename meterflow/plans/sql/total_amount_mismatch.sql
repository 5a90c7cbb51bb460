SELECT pickup_ts, payment_type, total_amount, parts, file_month
FROM (SELECT *, coalesce(fare_amount, 0) + coalesce(extra, 0) + coalesce(mta_tax, 0) + coalesce(tip_amount, 0) + coalesce(tolls_amount, 0) + coalesce(improvement_surcharge, 0) + coalesce(congestion_surcharge, 0) + coalesce(airport_fee, 0) AS parts FROM trip_records)
WHERE total_amount IS NULL OR abs(total_amount - parts) > 0.011
