-- Cleaned orders: latest version per order, nulls removed, first occurrences kept.
with latest as (
  select * from raw_orders
  qualify row_number() over (partition by order_id order by ingested_at desc) = 1
), b as (
  select user_id, order_id, order_date, store_id, list_filter(products, lambda x: x is not null) as b
  from latest where products is not null
)
select user_id, order_id, order_date, store_id,
       list_filter(b, lambda x, i: list_position(b, x) = i) as order_product_list
from b where len(b) > 0
