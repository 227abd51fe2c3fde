-- Revenue per channel with each live order split equally over its earlier touches (DuckDB).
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
conv as (select order_id, customer_id, created_at, total from current_orders where lower(status) <> 'cancelled'),
touches as (select coalesce(t.channel, 'direct') as ch, t.touched_at, s.customer_id
            from marketing_touches t join web_sessions s using (session_id)
            where s.customer_id is not null and t.touched_at is not null),
pairs as (select c.order_id, t.ch, c.total, count(*) over (partition by c.order_id) as n
          from conv c join touches t on t.customer_id = c.customer_id and t.touched_at <= c.created_at),
credits as (select order_id, ch, total::double / n as credit from pairs
            union all
            select order_id, 'direct', total::double from conv where order_id not in (select order_id from pairs)),
g as (select ch, sum(credit) as revenue, count(distinct order_id) as orders from credits group by 1)
select ch, revenue, orders, revenue / nullif((select sum(total)::double from conv), 0) from g
