-- The Avro file round trip returns exactly the purchasers rows.
SELECT id, first_name, last_name, email FROM purchasers
