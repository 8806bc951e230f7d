-- Landed rows that cleaning does not keep, with the reason.
with r as (
  select *, max(ingested_at) over (partition by order_id) as latest,
         row_number() over (partition by order_id order by ingested_at desc) as rn
  from raw_orders
)
select order_id, user_id, ingested_at,
  case when ingested_at < latest then 'superseded'
       when rn > 1 then 'redelivered'
       when products is null then 'null_basket'
       when len(products) = 0 then 'empty_basket'
       when len(list_filter(products, lambda x: x is not null)) = 0 then 'no_items' end as reason
from r
where ingested_at < latest or rn > 1 or products is null or len(products) = 0
   or len(list_filter(products, lambda x: x is not null)) = 0
