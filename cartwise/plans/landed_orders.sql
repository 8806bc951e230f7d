-- Every landed order row, unchanged.
select user_id, order_id, order_date, store_id, products, ingested_at from raw_orders
