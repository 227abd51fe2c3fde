-- Cumulative distribution of gaps of a day or more between live orders (DuckDB).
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
o as (select date_diff('day', created_at::date,
             lead(created_at::date) over (partition by customer_id order by created_at, order_id)) as gap
      from current_orders
      where lower(status) <> 'cancelled' and customer_id is not null and created_at is not null),
g as (select gap::int as gap, count(*) as n from o where gap >= 1 group by 1)
select gap, n, sum(n) over (order by gap), (sum(n) over (order by gap))::double / sum(n) over () from g
