-- Hit@5 of the rules on held-out last items over covered and over all cases.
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
), pairs as (
  select c.order_id, c.added, r.antecedent, r.consequent,
         (len(list_intersect(c.cart, r.antecedent)) * len(list_intersect(c.cart, r.antecedent)))
           / (len(r.antecedent) * len(c.cart)) as match,
         r.confidence, r.lift
  from cases c join rules r
    on len(list_intersect(c.cart, r.antecedent)) > 0 and not list_contains(c.cart, r.consequent)
), best as (
  select order_id, added, consequent, max(confidence * match) as rule_score from pairs group by all
), ranked as (
  select *, row_number() over (partition by order_id order by rule_score desc, consequent) as rank from best
  qualify rank <= 5
)
, per_case as (
  select c.order_id, max(r.order_id is not null) as covered, coalesce(max(r.consequent = c.added), false) as hit
  from cases c left join ranked r on r.order_id = c.order_id group by c.order_id
)
select count(*) filter (where hit) as hits, count(*) filter (where covered) as covered, count(*) as total,
       case when count(*) filter (where covered) = 0 then null
            else (count(*) filter (where hit)) / (count(*) filter (where covered)) end as hit_covered,
       coalesce((count(*) filter (where hit)) / nullif(count(*), 0), 0.0) as hit_all
from per_case
