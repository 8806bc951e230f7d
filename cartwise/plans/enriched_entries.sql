-- Live lookup entries with display name and price.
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
)
, shown as (
  select product_slug, arg_max(product_name, (category, product_name)) as product_name,
         arg_max(base_price, (category, product_name)) as base_price
  from product_catalog group by product_slug
)
select e.lookup_kind, e.lookup_key, e.pos, e.product, e.score,
       coalesce(s.product_name, e.product) as product_name, coalesce(s.base_price, 0.0) as base_price
from entries e left join shown s on s.product_slug = e.product
