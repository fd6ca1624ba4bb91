SELECT DISTINCT seller_city FROM sellers
WHERE lower(seller_city) LIKE '%sao%' OR lower(seller_city) LIKE '%são%'
