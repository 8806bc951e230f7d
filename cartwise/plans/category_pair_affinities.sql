-- Affinity of every ordered pair of catalog categories, with the default for unlisted pairs.
with cats as (select distinct category from product_catalog)
select a.category as category_a, b.category as category_b,
       coalesce(d.affinity, r.affinity, 0.05) as affinity
from cats a cross join cats b
left join category_affinity d on d.category_a = a.category and d.category_b = b.category
left join category_affinity r on r.category_a = b.category and r.category_b = a.category
