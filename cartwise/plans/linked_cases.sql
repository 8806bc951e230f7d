-- Evaluation cases with training ids.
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
), train as (select * from cleaned where is_train),
uids as (select user_id, dense_rank() over (order by user_id)::int as user_id_int from (select distinct user_id from train)),
iids as (select item, dense_rank() over (order by item)::int as item_id from (select distinct unnest(basket) as item from train)),
cases as (
  select order_id, user_id, list_slice(basket, 1, len(basket) - 1) as cart, basket[len(basket)] as added
  from cleaned where not is_train and len(basket) >= 2
), linked as (
  select c.order_id, c.user_id, u.user_id_int, c.cart, c.added, i.item_id as added_item_id
  from cases c join uids u on u.user_id = c.user_id join iids i on i.item = c.added
)
select order_id, user_id, user_id_int, cart, added, added_item_id from linked
