SELECT count(*)::BIGINT AS total_rows,
       count(*) FILTER (WHERE seller_id IS NULL OR trim(seller_id, ' ') = '')::BIGINT AS missing_seller_id,
       count(*) FILTER (WHERE seller_city IS NULL OR trim(seller_city, ' ') = '')::BIGINT AS missing_seller_city,
       count(*) FILTER (WHERE seller_state IS NULL OR trim(seller_state, ' ') = '')::BIGINT AS missing_seller_state
FROM sellers
