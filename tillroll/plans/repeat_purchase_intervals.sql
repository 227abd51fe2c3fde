-- Days from each live order to the same customer's next live order (DuckDB).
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
o as (select customer_id, order_id, created_at::date as d,
             lead(created_at::date) over (partition by customer_id order by created_at, order_id) as nd
      from current_orders
      where lower(status) <> 'cancelled' and customer_id is not null and created_at is not null)
select customer_id, order_id, d, nd, date_diff('day', d, nd)::int from o
