SELECT DISTINCT seller_city FROM sellers ORDER BY seller_city ASC NULLS LAST
