SELECT label, ids FROM (
  SELECT concat_ws(',', coalesce(z.borough, ''), coalesce(z.zone, ''), coalesce(z.service_zone, '')) AS label, list(zone_id ORDER BY zone_id) AS ids FROM zones z GROUP BY 1)
WHERE len(ids) > 1 ORDER BY 1
