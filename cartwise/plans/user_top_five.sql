-- Each user's five most-ordered items with their shares.
with latest as (
  select * from raw_orders
  qualify row_number() over (partition by order_id order by ingested_at desc) = 1
), b as (
  select user_id, order_id, list_filter(products, lambda x: x is not null) as b
  from latest where products is not null
), cleaned as (
  select user_id, order_id, list_filter(b, lambda x, i: list_position(b, x) = i) as basket,
         ('0x' || substr(md5('42:' || order_id), 1, 8))::bigint < 3435973837 as is_train
  from b where len(b) > 0
), g as (select user_id, item, count(*) as cnt from (select user_id, unnest(basket) as item from cleaned) group by all),
s as (select *, cnt / sum(cnt) over (partition by user_id) as share from g),
top as (
  select user_id, row_number() over (partition by user_id order by cnt desc, item) as rank, item as product, share as score
  from s qualify rank <= 5
)
select user_id, rank::int as rank, product, score from top
