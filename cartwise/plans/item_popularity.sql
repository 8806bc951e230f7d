-- Cleaned orders holding each item and their share of all cleaned orders.
with latest as (
  select * from raw_orders
  qualify row_number() over (partition by order_id order by ingested_at desc) = 1
), b as (
  select list_filter(products, lambda x: x is not null) as b from latest where products is not null
), c as (
  select list_filter(b, lambda x, i: list_position(b, x) = i) as basket from b where len(b) > 0
), n as (select count(*) as n from c)
select product, count(*) as count, count(*) / (select n from n) as support
from (select unnest(basket) as product from c)
group by product
