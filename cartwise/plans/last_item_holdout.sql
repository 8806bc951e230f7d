-- Evaluation cases: test baskets of two or more items, the last one held out.
with latest as (
  select * from raw_orders
  qualify row_number() over (partition by order_id order by ingested_at desc) = 1
), b as (
  select user_id, order_id, list_filter(products, lambda x: x is not null) as b
  from latest where products is not null
), c as (
  select user_id, order_id, list_filter(b, lambda x, i: list_position(b, x) = i) as basket
  from b where len(b) > 0
    and ('0x' || substr(md5('42:' || order_id), 1, 8))::bigint >= 3435973837
)
select order_id, user_id, list_slice(basket, 1, len(basket) - 1) as cart, basket[len(basket)] as added
from c where len(basket) >= 2
