-- Known-user requests: stored list minus cart items, first five.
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
), known as (
  select request_id, user_id, coalesce(cart, []) as cart from cart_requests
  where mode = 'known' and user_id is not null and user_id <> ''
), krecs as (
  select k.request_id, e.product, e.score,
         row_number() over (partition by k.request_id order by e.pos) as rank
  from known k join entries e on e.lookup_kind = 'user' and e.lookup_key = k.user_id
  where not coalesce(list_contains(k.cart, e.product), false)
  qualify rank <= 5
)
select request_id, rank::int as rank, product, score from krecs
