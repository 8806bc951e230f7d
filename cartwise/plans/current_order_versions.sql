-- The latest landed row of every order.
select user_id, order_id, order_date, store_id, products, ingested_at
from raw_orders
qualify row_number() over (partition by order_id order by ingested_at desc) = 1
