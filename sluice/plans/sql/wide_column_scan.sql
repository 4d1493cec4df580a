-- One typed row per row key from the newest cell of each declared qualifier.
WITH cells AS (
    SELECT rowkey, family, qualifier, arg_max(cell_value, cell_ts) AS v
    FROM country_cells GROUP BY rowkey, family, qualifier
),
flat AS (
    SELECT rowkey,
           max(v) FILTER (WHERE family = 'f1' AND qualifier = 'country_id') AS country_id,
           max(v) FILTER (WHERE family = 'f1' AND qualifier = 'country_name') AS country_name,
           max(v) FILTER (WHERE family = 'f1' AND qualifier = 'country_name_cn') AS country_name_cn,
           max(v) FILTER (WHERE family = 'f1' AND qualifier = 'currency') AS currency,
           max(v) FILTER (WHERE family = 'f1' AND qualifier = 'region_name') AS region_name,
           max(v) FILTER (WHERE family = 'f2' AND qualifier = 'record_timestamp3') AS ts3,
           max(v) FILTER (WHERE family = 'f2' AND qualifier = 'gdp') AS gdp
    FROM cells GROUP BY rowkey
)
SELECT rowkey,
       CASE WHEN regexp_full_match(trim(country_id), '[+-]?[0-9]+')
            THEN TRY_CAST(trim(country_id) AS INTEGER) END AS country_id,
       country_name, country_name_cn, currency, region_name,
       TRY_STRPTIME(ts3, '%Y-%m-%d %H:%M:%S.%g') AS record_timestamp3,
       TRY_CAST(gdp AS DECIMAL(10,4)) AS gdp
FROM flat
