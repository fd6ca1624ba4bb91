SELECT DISTINCT seller_city FROM sellers WHERE seller_city LIKE '%/%'
