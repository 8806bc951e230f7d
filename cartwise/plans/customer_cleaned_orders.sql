-- Cleaned customer export orders: extras removed, names mapped to slugs.
with src as (
  select user_id, order_id, order_date, store_id,
         list_filter(products, lambda x: x is not null and x not in ('Ketchup Packet', 'Paper Napkins', 'Cutlery Kit')) as products
  from source_orders where products is not null and len(products) > 0
), names as (select distinct product_name, product_slug from product_catalog),
e as (
  select s.user_id, s.order_id, s.order_date, s.store_id, i as pos, s.products[i] as name
  from src s cross join range(1, len(s.products) + 1) as g(i)
), m as (
  select e.user_id, e.order_id, e.order_date, e.store_id, e.pos, n.product_slug
  from e join names n on n.product_name = e.name
), firsts as (
  select user_id, order_id, order_date, store_id, product_slug, min(pos) as pos
  from m group by all
)
select user_id, order_id, order_date, store_id, list(product_slug order by pos, product_slug) as order_product_list
from firsts group by user_id, order_id, order_date, store_id
