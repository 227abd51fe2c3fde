-- Channel sequences before orders, from all pairs of touches and later orders (DuckDB).
with current_orders as (
    select * from shop_orders qualify row_number() over (
        partition by order_id order by updated_at desc nulls last, payment_status desc nulls last, status desc nulls last,
            total desc nulls last, created_at desc nulls last, customer_id desc nulls last, session_id desc nulls last) = 1),
live as (select * from current_orders where lower(status) <> 'cancelled'),
served as (
    select o.order_id, t.touch_id, t.touched_at, coalesce(t.channel, 'direct') as channel
    from marketing_touches t join web_sessions s using (session_id)
    join live o on o.customer_id = s.customer_id and o.created_at >= t.touched_at
    qualify row_number() over (partition by t.touch_id order by o.created_at, o.order_id) = 1),
marked as (select *, lag(channel) over (partition by order_id order by touched_at, touch_id) as before from served),
paths as (
    select order_id, min(touched_at) as first_touch,
        string_agg(channel, ' > ' order by touched_at, touch_id) filter (before is distinct from channel) as path
    from marked group by 1)
select coalesce(path, 'direct'), count(*), sum(total), avg(epoch_us(created_at) - epoch_us(first_touch)) / 86400e6
from live left join paths using (order_id) group by 1
