-- Case-insensitive substring search of display names for a batch of terms.
with terms(term) as (values ('LATTE'), ('brûlée'), ('  fries'), ('pie'), ('')),
hits as (
  select t.term, c.* from terms t join product_catalog c on contains(lower(c.product_name), lower(t.term))
)
select term, row_number() over (partition by term order by category, product_name, product_id)::int as position,
       product_id, product_name, product_slug, category, base_price
from hits
