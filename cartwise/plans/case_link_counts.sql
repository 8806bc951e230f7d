-- Evaluation cases kept by linking and those dropped for an unseen user or item.
with latest as (
  select * from raw_orders
  qualify row_number() over (partition by order_id order by ingested_at desc) = 1
), b as (
  select user_id, order_id, order_date, list_filter(products, lambda x: x is not null) as b
  from latest where products is not null
), cleaned as (
  select user_id, order_id, order_date, list_filter(b, lambda x, i: list_position(b, x) = i) as basket,
         ('0x' || substr(md5('42:' || order_id), 1, 8))::bigint < 3435973837 as is_train
  from b where len(b) > 0
)
, train as (select * from cleaned where is_train),
users as (select distinct user_id from train),
items as (select distinct unnest(basket) as item from train),
cases as (
  select user_id, basket[len(basket)] as added from cleaned where not is_train and len(basket) >= 2
)
select count(*) as cases,
       count(*) filter (where u.user_id is not null and i.item is not null) as kept,
       count(*) filter (where u.user_id is null) as unseen_user,
       count(*) filter (where u.user_id is not null and i.item is null) as unseen_item
from cases c left join users u on u.user_id = c.user_id left join items i on i.item = c.added
