-- Every log row left-joined to the registry on req_body['driverId'].
SELECT l.log_seq, l.req_body['driverId'] AS driver_id, d.vin, d.vehicle_level
FROM service_log l
LEFT JOIN drivers d ON d.uid = l.req_body['driverId']
