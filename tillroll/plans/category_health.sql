-- Paid sales, units, revenue and return rate per category name (DuckDB).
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
sales as (
    select v.category_name as category, count(distinct l.order_id) as orders_with_category,
           sum(l.qty)::bigint as units_sold, sum(l.qty * l.unit_price) as revenue
    from lines l join current_orders o using (order_id) join catalog_variants v using (variant_id)
    where o.payment_status = 'paid' group by 1),
rets as (select v.category_name as category, count(*) as returns
         from return_lines r join catalog_variants v using (variant_id)
         where v.category_name is not null group by 1)
select s.category, s.orders_with_category, s.units_sold, s.revenue, coalesce(r.returns, 0),
       100.0 * coalesce(r.returns, 0) / nullif(s.orders_with_category, 0)
from sales s left join rets r on s.category = r.category
