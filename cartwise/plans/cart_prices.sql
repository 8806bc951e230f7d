-- Cart subtotals: each distinct known slug priced once.
with shown as (
  select product_slug, arg_max(base_price, (category, product_name)) as base_price
  from product_catalog group by product_slug
), items as (
  select distinct request_id, unnest(list_filter(cart, lambda x: x is not null)) as item
  from cart_requests where cart is not null
)
select r.request_id, count(s.base_price)::int as items,
       coalesce(sum(s.base_price::decimal(12, 2)), 0)::decimal(12, 2) as subtotal
from cart_requests r
left join items i on i.request_id = r.request_id
left join shown s on s.product_slug = i.item
group by r.request_id
