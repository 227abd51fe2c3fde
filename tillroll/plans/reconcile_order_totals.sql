-- Header totals against summed clean line totals per order (DuckDB).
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
l as (select order_id, sum(line_total) as lt, count(*) as n
      from (select distinct order_id, line_no, variant_id, qty, unit_price, line_total from order_lines) group by 1)
select coalesce(o.order_id, l.order_id), o.total, l.lt, coalesce(l.n, 0), o.total - l.lt,
       case when o.order_id is null then 'no_order' when l.order_id is null then 'no_lines'
            when o.total is null or l.lt is null then 'null_total'
            when abs(o.total - l.lt) <= 0.005 * abs(l.lt) then 'match' else 'mismatch' end
from current_orders o full join l on o.order_id = l.order_id
