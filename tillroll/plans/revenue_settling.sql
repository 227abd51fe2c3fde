-- Orders and revenue per day now and as known 1, 7 and 30 days later: each past state is built anew (DuckDB).
with feed as (select distinct * from shop_orders),
latest as (select max(updated_at) as at from feed),
days as (select distinct order_date from (
    select created_at::date as order_date, row_number() over (
        partition by order_id order by updated_at desc nulls last, payment_status desc nulls last, status desc nulls last,
            total desc nulls last, created_at desc nulls last, customer_id desc nulls last, session_id desc nulls last) as rn
    from feed) where rn = 1 and order_date is not null),
moments as (
    select order_date, null::int as n, null::timestamp as moment from days
    union all select order_date, n, order_date + to_days(n::int) from days, (values (1), (7), (30)) v(n)),
states as (
    select m.order_date as of_date, m.n, f.*, row_number() over (
        partition by m.order_date, m.n, f.order_id
        order by f.updated_at desc nulls last, f.payment_status desc nulls last, f.status desc nulls last, f.total desc nulls last,
            f.created_at desc nulls last, f.customer_id desc nulls last, f.session_id desc nulls last) as rn
    from moments m join feed f on m.n is null or f.updated_at < m.moment),
totals as (
    select of_date, n, count(*) as orders, coalesce(sum(total), 0) as revenue
    from states where rn = 1 and created_at::date = of_date group by 1, 2),
shown as (
    select m.order_date, m.n, coalesce(t.orders, 0) as orders, coalesce(t.revenue, 0) as revenue
    from moments m cross join latest l left join totals t on t.of_date = m.order_date and t.n is not distinct from m.n
    where m.n is null or m.moment <= l.at)
select order_date, max(orders) filter (n is null), max(revenue) filter (n is null), max(orders) filter (n = 1), max(revenue) filter (n = 1),
    max(orders) filter (n = 7), max(revenue) filter (n = 7), max(orders) filter (n = 30), max(revenue) filter (n = 30)
from shown group by 1
