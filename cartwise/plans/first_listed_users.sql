-- First 20 users with a live user list, with profile fields.
with latest as (
  select * from raw_orders
  qualify row_number() over (partition by order_id order by ingested_at desc) = 1
), visits as (
  select user_id, store_id, count(*) as visits from latest group by all
), profiles as (
  select user_id, store_id as primary_store, visits as store_visits,
         sum(visits) over (partition by user_id) as total_orders
  from visits
  qualify row_number() over (partition by user_id order by visits desc, store_id asc nulls last) = 1
)
, live as (
  select distinct lookup_key as user_id from served_lookups where lookup_kind = 'user'
  order by user_id limit 20
)
select l.user_id, p.primary_store, p.total_orders from live l left join profiles p on p.user_id = l.user_id
