-- Catalog categories by display priority, then name.
with prio(category, priority) as (values
  ('Entrees', 0), ('Sides', 1), ('Drinks', 2), ('Desserts', 3),
  ('Electronics', 0), ('Accessories', 1), ('Clothing', 2), ('Home', 3),
  ('Produce', 0), ('Dairy', 1), ('Bakery', 2), ('Pantry', 3)),
cats as (
  select distinct c.category, coalesce(p.priority, 99)::int as priority
  from product_catalog c left join prio p on p.category = c.category
)
select row_number() over (order by priority, category)::int as position, category, priority from cats
