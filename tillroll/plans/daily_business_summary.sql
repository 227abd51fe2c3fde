-- Daily revenue, order rates, refunds and row-over-row revenue change over the
-- trailing 90 days of current orders (DuckDB dialect).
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
cutoff as (select max(created_at) - interval '90 days' as c from current_orders),
daily as (
    select cast(created_at as date) as order_date, sum(total) as revenue, count(*) as orders,
           count(*) filter (where payment_status = 'paid') as paid_orders,
           count(*) filter (where lower(status) = 'cancelled') as cancelled_orders
    from current_orders where created_at >= (select c from cutoff) group by 1
),
refunds_daily as (
    select cast(created_at as date) as order_date, sum(amount) as refunds_amount
    from refunds where created_at >= (select c from cutoff) group by 1
)
select d.order_date, d.revenue, d.orders,
       d.revenue::double / nullif(d.orders, 0) as aov,
       d.paid_orders::double / nullif(d.orders, 0) as paid_order_rate,
       d.cancelled_orders::double / nullif(d.orders, 0) as cancelled_order_rate,
       coalesce(r.refunds_amount, 0) as refunds_amount,
       d.revenue::double / nullif(lag(d.revenue, 1) over (order by d.order_date), 0)::double - 1 as revenue_vs_yesterday_pct,
       d.revenue::double / nullif(lag(d.revenue, 7) over (order by d.order_date), 0)::double - 1 as revenue_vs_last_weekday_pct
from daily d left join refunds_daily r using (order_date)
order by d.order_date desc
