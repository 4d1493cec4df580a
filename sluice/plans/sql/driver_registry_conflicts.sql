-- Driver ids with two or more registry rows, how many distinct vins and
-- levels they carry, and the newest row (ties broken by vin, then level).
SELECT uid, count(*) AS rows, count(DISTINCT vin) AS distinct_vins,
       count(DISTINCT vehicle_level) AS distinct_levels,
       timezone('UTC', max(updated_at)) AS last_update,
       arg_max(vin, (updated_at, vin, vehicle_level)) AS latest_vin,
       arg_max(vehicle_level, (updated_at, vin, vehicle_level)) AS latest_level
FROM drivers
GROUP BY uid
HAVING count(*) >= 2
