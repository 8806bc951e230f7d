-- The catalog in display order.
select row_number() over (order by category, product_name, product_id)::int as position,
       product_id, product_name, product_slug, category, base_price
from product_catalog
