-- Daily paid sales per category against the same day a week earlier (DuckDB).
with current_orders as (
    select * exclude (rn) from (
        select *, row_number() over (
            partition by order_id
            order by updated_at desc nulls last, payment_status desc nulls last, status desc nulls last,
                     total desc nulls last, created_at desc nulls last, customer_id desc nulls last,
                     session_id desc nulls last) as rn
        from shop_orders)
    where rn = 1
),
lines as (select distinct order_id, line_no, variant_id, qty, unit_price, line_total from order_lines),
d as (select o.created_at::date as day, v.category_name as cat, count(distinct l.order_id) as orders,
             sum(l.qty)::bigint as units, sum(l.qty * l.unit_price) as revenue
      from lines l join current_orders o using (order_id) join catalog_variants v using (variant_id)
      where o.payment_status = 'paid' and o.created_at is not null group by 1, 2)
select a.day, a.cat, a.orders, a.units, a.revenue, a.revenue::double / nullif(b.revenue, 0)::double - 1
from d a left join d b on b.day = a.day - 7 and b.cat is not distinct from a.cat
