-- One current row per order: the newest version wins, later columns breaking ties (DuckDB).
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
x as (select 1)
select order_id, customer_id, session_id, status, payment_status, total, created_at, updated_at from current_orders
