SELECT seller_city FROM sellers WHERE seller_city <> trim(seller_city, ' ')
