-- Share of orders that start with each product, and which categories follow a first item's category.
with latest as (
  select order_id, products from raw_orders
  qualify row_number() over (partition by order_id order by ingested_at desc) = 1
), cats as (
  select product_slug, max(category) as category from product_catalog group by product_slug
), entries as (
  select order_id, unnest(products) as product_slug, generate_subscripts(products, 1) as pos from latest
), items as (
  select order_id, product_slug, category, min(pos) as pos
  from entries join cats using (product_slug) group by all
), placed as (
  select *, row_number() over (partition by order_id order by pos) as place from items
), starts as (
  select order_id, product_slug, category from placed where place = 1
), weights as (
  select 'weight' as measure, c.product_slug as subject, '' as other,
         coalesce(count(s.order_id)::double / nullif((select count(*) from starts), 0), 0) as value
  from cats c left join starts s using (product_slug) group by c.product_slug
), names as (
  select distinct category from product_catalog
), begun as (
  select category, count(*) as n from starts group by category
), joint as (
  select s.category as a, p.category as b, count(distinct s.order_id) as n
  from starts s join placed p on p.order_id = s.order_id and p.place > 1 group by all
)
select * from weights
union all
select 'affinity', x.category, y.category,
       case when begun.n is null then 0.05 else coalesce(joint.n, 0)::double / begun.n end
from names x cross join names y
left join begun on begun.category = x.category
left join joint on joint.a = x.category and joint.b = y.category
