SELECT count(*)::BIGINT AS total_rows, (count(*) - count(seller_id))::BIGINT AS missing_seller_id,
       (count(*) - count(seller_zip_code_prefix))::BIGINT AS missing_zip,
       (count(*) - count(seller_city))::BIGINT AS missing_city, (count(*) - count(seller_state))::BIGINT AS missing_state
FROM sellers
