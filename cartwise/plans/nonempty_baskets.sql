-- Landed rows whose basket is non-null with at least one element.
select user_id, order_id, order_date, store_id, products, ingested_at
from raw_orders
where products is not null and len(products) > 0
