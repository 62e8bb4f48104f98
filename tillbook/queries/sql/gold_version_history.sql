SELECT * EXCLUDE (sale_date) FROM sale_versions
