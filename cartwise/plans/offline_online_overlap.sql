-- For anonymous carts: overlap of offline whole-cart scoring with the merged one-item lists.
with recursive latest as (
  select * from raw_orders
  qualify row_number() over (partition by order_id order by ingested_at desc) = 1
), b as (
  select user_id, order_id, list_filter(products, lambda x: x is not null) as b
  from latest where products is not null
), cleaned as (
  select user_id, order_id, list_filter(b, lambda x, i: list_position(b, x) = i) as basket,
         ('0x' || substr(md5('42:' || order_id), 1, 8))::bigint < 3435973837 as is_train
  from b where len(b) > 0
), train as (
  select basket from cleaned where is_train
), n as (
  select count(*) as n, greatest(2, (count(*) + 499) // 500) as mc from train
), f1 as (
  select item, count(*) as c from (select unnest(basket) as item from train)
  group by item having count(*) >= (select mc from n)
), itemsets(k, items, freq) as (
  select 1, [item], c from f1
  union all
  select s.k + 1, list_append(s.items, u.x), count(*)
  from itemsets s
  join train t on list_has_all(t.basket, s.items)
  cross join unnest(t.basket) as u(x)
  where u.x > s.items[-1] and u.x in (select item from f1)
  group by s.k, s.items, u.x
  having count(*) >= (select mc from n)
), rules as (
  select a.items as antecedent, y.items[1] as consequent,
         s.freq / a.freq as confidence,
         (s.freq / a.freq) / (y.freq / (select n from n)) as lift,
         s.freq / (select n from n) as support
  from itemsets s
  cross join unnest(s.items) as u(y)
  join itemsets a on a.items = list_filter(s.items, lambda x: x <> u.y)
  join itemsets y on y.items = [u.y]
  where s.k >= 2
), cases as (
  select order_id, user_id, list_slice(basket, 1, len(basket) - 1) as cart, basket[len(basket)] as added
  from cleaned where not is_train and len(basket) >= 2
)
, carts as (
  select distinct product_slug from product_catalog
), lpairs as (
  select c.product_slug, r.consequent, max(r.confidence * (1 / len(r.antecedent))) as rule_score
  from carts c join rules r on list_contains(r.antecedent, c.product_slug) and r.consequent <> c.product_slug
  group by all
), lranked as (
  select *, row_number() over (partition by product_slug order by rule_score desc, consequent) as rank
  from lpairs qualify rank <= 5
)
, anon as (
  select request_id, cart,
         list_filter(list_filter(cart, lambda x: x is not null),
                     lambda x, i: list_position(list_filter(cart, lambda y: y is not null), x) = i) as clean
  from cart_requests where mode = 'anonymous' and cart is not null and len(cart) > 0
), opairs as (
  select a.request_id, r.consequent,
         r.confidence * ((len(list_intersect(a.clean, r.antecedent)) * len(list_intersect(a.clean, r.antecedent)))
           / (len(r.antecedent) * len(a.clean))) as score
  from anon a join rules r
    on len(a.clean) > 0 and len(list_intersect(a.clean, r.antecedent)) > 0 and not list_contains(a.clean, r.consequent)
), offline as (
  select request_id, consequent as product from (
    select request_id, consequent, max(score) as score from opairs group by all)
  qualify row_number() over (partition by request_id order by score desc, consequent) <= 5
), akeys as (
  select distinct request_id, cart, unnest(cart) as item from anon
), osum as (
  select a.request_id, l.consequent as product, sum(l.rule_score::varchar::decimal(38, 18))::double as score
  from akeys a join lranked l on l.product_slug = a.item
  where not coalesce(list_contains(a.cart, l.consequent), false)
  group by all
), online as (
  select request_id, product from osum
  qualify row_number() over (partition by request_id order by score desc, product) <= 5
)
select a.request_id,
       (select count(*) from offline o where o.request_id = a.request_id)::int as offline_count,
       (select count(*) from online n where n.request_id = a.request_id)::int as online_count,
       (select count(*) from offline o join online n on n.request_id = o.request_id and n.product = o.product
        where o.request_id = a.request_id)::int as overlap
from anon a
