-- Seller dimension: the four seller columns as given.
SELECT seller_id, seller_zip_code_prefix, seller_city, seller_state FROM sellers
