SELECT * FROM pool_launches QUALIFY row_number() OVER (PARTITION BY address ORDER BY launch_id) = 1
