-- Cleaned orders per order date and item; orders without a date left out.
with latest as (
  select * from raw_orders
  qualify row_number() over (partition by order_id order by ingested_at desc) = 1
), b as (
  select user_id, order_id, order_date, list_filter(products, lambda x: x is not null) as b
  from latest where products is not null
), cleaned as (
  select user_id, order_id, order_date, list_filter(b, lambda x, i: list_position(b, x) = i) as basket,
         ('0x' || substr(md5('42:' || order_id), 1, 8))::bigint < 3435973837 as is_train
  from b where len(b) > 0
)
select order_date, product, count(*) as orders
from (select order_date, unnest(basket) as product from cleaned where order_date is not null)
group by all
