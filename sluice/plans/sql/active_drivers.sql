-- Distinct non-null driver ids per 30 s window, city and vehicle level over
-- successful fleet-app location uploads left-joined to the registry.
SELECT make_timestamp((epoch_us(l.dt) // 30000000 + 1) * 30000000) AS index_time,
       l.extra_info['cityCode'] AS city_code, d.vehicle_level,
       CAST(count(DISTINCT l.req_body['driverId']) AS VARCHAR) AS index_value
FROM service_log l
LEFT JOIN drivers d ON d.uid = l.req_body['driverId']
WHERE l.ret_code = '0' AND l.servicename = 'dispatch.uploadLocation'
  AND l.req_body['appId'] = 'fleet_card'
GROUP BY 1, 2, 3
