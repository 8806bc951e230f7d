-- Landed baskets without condiments and cutlery, first occurrences kept; emptied baskets dropped.
with kept as (
  select user_id, order_id, order_date, store_id, ingested_at,
         list_filter(products, lambda x: x is null or x not in
           ('ketchup-packet', 'paper-napkins', 'cutlery-kit', 'extra-sauce-cup', 'ice-cup')) as b
  from raw_orders
  where products is not null and len(products) > 0
)
select user_id, order_id, order_date, store_id,
       list_filter(b, lambda x, i: list_position(b, x) = i) as products, ingested_at
from kept
where len(b) > 0
