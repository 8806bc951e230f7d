-- Anonymous requests: cart items' lists summed per product, five best.
with live as (
  select lookup_kind, lookup_key, recommendations, published_at from served_lookups
  qualify row_number() over (partition by lookup_kind, lookup_key order by published_at desc) = 1
), parsed as (
  select lookup_kind, lookup_key,
         case when json_valid(recommendations) then from_json(recommendations,
           '[{"consequent":"VARCHAR","product":"VARCHAR","rule_score":"DOUBLE","score":"DOUBLE"}]')
         end as l
  from live
), entries as (
  select lookup_kind, lookup_key, i::int as pos,
         coalesce(l[i].consequent, l[i].product, '') as product,
         coalesce(l[i].rule_score, l[i].score, 0.0) as score
  from parsed cross join range(1, len(l) + 1) as g(i)
  where l is not null
), anon as (
  select request_id, cart from cart_requests
  where mode = 'anonymous' and cart is not null and len(cart) > 0
), akeys as (
  select distinct request_id, cart, unnest(cart) as item from anon
), asum as (
  select a.request_id, e.product, sum(e.score::varchar::decimal(38, 18))::double as score
  from akeys a join entries e on e.lookup_kind = 'item' and e.lookup_key = a.item
  where not coalesce(list_contains(a.cart, e.product), false)
  group by all
), arecs as (
  select *, row_number() over (partition by request_id order by score desc, product) as rank
  from asum qualify rank <= 5
)
select request_id, rank::int as rank, product, score from arecs
