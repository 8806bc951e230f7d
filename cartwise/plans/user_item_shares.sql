-- Orders per user and item over cleaned orders, and the share of the user's item total.
with latest as (
  select * from raw_orders
  qualify row_number() over (partition by order_id order by ingested_at desc) = 1
), b as (
  select user_id, list_filter(products, lambda x: x is not null) as b
  from latest where products is not null
), c as (
  select user_id, list_filter(b, lambda x, i: list_position(b, x) = i) as basket from b where len(b) > 0
), n as (
  select user_id, unnest(basket) as product_slug from c
), g as (
  select user_id, product_slug, count(*) as item_order_count from n group by all
)
select user_id, product_slug, item_order_count,
       item_order_count / sum(item_order_count) over (partition by user_id) as proportion_of_orders
from g
