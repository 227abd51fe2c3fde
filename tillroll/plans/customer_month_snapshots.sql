-- Every customer at each month's start, with the order feed replayed up to that moment (DuckDB).
with current_orders as (
    select * from shop_orders qualify row_number() over (
        partition by order_id order by updated_at desc nulls last, payment_status desc nulls last, status desc nulls last,
            total desc nulls last, created_at desc nulls last, customer_id desc nulls last, session_id desc nulls last) = 1),
live as (select * from current_orders where lower(status) <> 'cancelled'),
ends as (select min(created_at) as lo, max(created_at) as hi from current_orders),
months as (select unnest(generate_series(date_trunc('month', lo), hi, interval 1 month)) as moment, lo, hi from ends),
snapshots as (select moment, hi from months where moment > lo and moment <= hi),
states as (
    select s.moment, f.* from snapshots s join shop_orders f on f.updated_at < s.moment
    qualify row_number() over (
        partition by s.moment, f.order_id order by f.updated_at desc, f.payment_status desc nulls last, f.status desc nulls last,
            f.total desc nulls last, f.created_at desc nulls last, f.customer_id desc nulls last, f.session_id desc nulls last) = 1),
ordered as (
    select moment, customer_id, count(*) as orders, sum(total) as revenue, max(created_at)::date as last_order
    from states where lower(status) <> 'cancelled' and created_at < moment group by all),
visits as (
    select moment, customer_id, count(*) as sessions from snapshots join web_sessions on started_at < moment group by all),
buyers as (
    select distinct moment, customer_id from snapshots join live on created_at >= moment and created_at < moment + interval 30 days)
select s.moment::date, c.customer_id, coalesce(o.orders, 0), coalesce(o.revenue, 0), o.last_order, coalesce(v.sessions, 0),
    case when s.moment + interval 30 days <= s.hi then b.customer_id is not null end
from snapshots s
join shop_customers c on c.created_at < s.moment
left join ordered o on o.moment = s.moment and o.customer_id = c.customer_id
left join visits v on v.moment = s.moment and v.customer_id = c.customer_id
left join buyers b on b.moment = s.moment and b.customer_id = c.customer_id
