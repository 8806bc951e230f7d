-- Match percentages of every answered request's products.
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
), checked as (
  select request_id, mode, user_id, cart,
    case when mode is null or mode not in ('known', 'anonymous') then 'unknown mode'
         when cart is null or list_contains(list_transform(cart, lambda x: x is null), true) then 'invalid cart'
         when mode = 'known' and (user_id is null or user_id = '') then 'user required'
         when mode = 'anonymous' and len(cart) = 0 then 'cart required' end as error
  from cart_requests
), recs as (
  select request_id, rank, product, score from krecs
  union all select request_id, rank, product, score from arecs
), lists as (
  select request_id, list(product order by rank) as products, list(round(printf('%.25f', score)::decimal(38, 25), 4)::double order by rank) as scores
  from recs group by request_id
), answers as (
  select c.request_id, c.mode,
         case when c.error is not null then null when c.mode = 'known' then 'als' else 'mba' end as source,
         c.error,
         case when c.error is null then coalesce(l.products, []) else [] end as products,
         case when c.error is null then coalesce(l.scores, []) else [] end as scores
  from checked c left join lists l on l.request_id = c.request_id
), rows as (
  select request_id, i::int as rank, products[i] as product, scores[i] as score
  from answers cross join range(1, len(products) + 1) as g(i)
  where error is null and len(products) > 0
), pct as (
  select *, case when max(score) over w - min(score) over w < 0.001 then 95
                 else floor(60 + 35 * (score - min(score) over w) / (max(score) over w - min(score) over w) + 0.5)
            end::int as match_pct
  from rows window w as (partition by request_id)
), shown as (
  select product_slug, arg_max(product_name, (category, product_name)) as product_name,
         arg_max(base_price, (category, product_name)) as base_price
  from product_catalog group by product_slug
)
select request_id, rank, product, score, match_pct from pct
