-- Customers with two or more refunded orders and a tenth of their orders' value refunded (DuckDB).
with current_orders as (
    select * from shop_orders qualify row_number() over (
        partition by order_id order by updated_at desc nulls last, payment_status desc nulls last, status desc nulls last,
            total desc nulls last, created_at desc nulls last, customer_id desc nulls last, session_id desc nulls last) = 1),
live as (select * from current_orders where lower(status) <> 'cancelled' and customer_id is not null),
valued as (select customer_id, count(*) as orders, sum(total) as order_value from live group by 1),
refunded as (
    select customer_id, count(distinct order_id) as refunded_orders, sum(amount) as refunds_amount
    from live join refunds r using (order_id) group by 1)
select customer_id, orders, order_value, refunded_orders, refunds_amount, refunds_amount::double / order_value::double
from valued join refunded using (customer_id)
where order_value > 0 and refunded_orders >= 2 and refunds_amount::double / order_value::double >= 0.1
