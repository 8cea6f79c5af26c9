SELECT 'carrier_id' AS foreign_key, *
FROM prior_fact ANTI JOIN prior_dim_carrier USING (carrier_id)
WHERE carrier_id IS NOT NULL
UNION ALL
SELECT 'airport_id', *
FROM prior_fact ANTI JOIN prior_dim_airport USING (airport_id)
WHERE airport_id IS NOT NULL
