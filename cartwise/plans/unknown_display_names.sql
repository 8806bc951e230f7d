-- Display names in the customer export that match no catalog name, with their frequency.
with names as (select distinct product_name from product_catalog),
e as (
  select rid, x as name from (select row_number() over () as rid, products from source_orders where products is not null)
  cross join unnest(products) as u(x)
  where x is not null
)
select name, count(*) as occurrences, count(distinct rid) as orders
from e where name not in (select product_name from names)
group by name
