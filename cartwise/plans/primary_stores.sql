-- Each user's most-visited store over current order versions.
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
select user_id, primary_store, store_visits from profiles
