"""DuckDB reference queries that the tests compare the store sales jobs against."""

FEATURE_MATRIX = """
SELECT file_name, store_id, day_index,
       list_transform(
           [store_id, day_index, x1, x2, x3, x4, x5, x6, x7, x8, x9, x10,
            store_x1, store_x2, store_x3, store_x4, store_x5, store_x6, store_x7, store_x8, store_x9, store_x10],
           lambda feature: coalesce(feature, 0)::FLOAT) AS features,
       if(sales IS NULL OR isnan(sales), 0, sales)::FLOAT AS target
FROM store_days LEFT JOIN stores USING (store_id)
"""

POSITIONAL_MATCHES = """
SELECT d.store_id, days, by_row.store_id AS store_in_that_row,
       by_row.store_id IS NOT DISTINCT FROM by_key.store_id AS same_as_by_key
FROM (SELECT store_id, count(*) AS days FROM store_days GROUP BY ALL) d
LEFT JOIN (SELECT store_id, row_number() OVER (ORDER BY store_id) - 1 AS row FROM stores) by_row ON row = d.store_id
LEFT JOIN stores by_key ON by_key.store_id = d.store_id
"""
