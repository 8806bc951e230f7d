-- Landed rows with each basket element kept at its first position only.
select user_id, order_id, order_date, store_id,
       case when products is null then null
            else list_filter(products, lambda x, i: list_position(products, x) = i) end as products,
       ingested_at
from raw_orders
