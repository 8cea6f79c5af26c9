SELECT DISTINCT * REPLACE (upper(trim(airport, ' ')) AS airport) FROM silver WHERE date IS NOT NULL
