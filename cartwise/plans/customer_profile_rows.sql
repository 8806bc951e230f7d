-- Profiles from the customers' own export: rows equal in user, order, date and store are one order.
with placed as (
  select distinct user_id, order_id, order_date, store_id from source_orders where user_id is not null
), visits as (
  select user_id, store_id, count(*) as visits from placed group by all
)
select user_id, store_id as primary_store, visits as store_visits,
       (sum(visits) over (partition by user_id))::bigint as total_orders
from visits
qualify row_number() over (partition by user_id order by visits desc, store_id asc nulls last) = 1
