-- Cancelled share of each day's orders by country, payment method, channel and category (DuckDB).
with current_orders as (
    select * from shop_orders qualify row_number() over (
        partition by order_id order by updated_at desc nulls last, payment_status desc nulls last, status desc nulls last,
            total desc nulls last, created_at desc nulls last, customer_id desc nulls last, session_id desc nulls last) = 1),
cust as (select customer_id, case when c is null or lower(c) in ('', 'n/a') then 'N/A' else c end as country
         from (select customer_id, regexp_replace(country, '^\s+|\s+$', '', 'g') as c from shop_customers)),
attempt as (select order_id, method_name from payment_attempts
            qualify row_number() over (partition by order_id order by attempted_at nulls last, transaction_id) = 1),
touch as (select session_id, channel from marketing_touches where session_id is not null
          qualify row_number() over (partition by session_id order by touched_at nulls last, touch_id) = 1),
categories as (select distinct l.order_id, v.category_name from order_lines l left join catalog_variants v using (variant_id)),
o as (select order_id, created_at::date as order_date, customer_id, session_id, coalesce(lower(status) = 'cancelled', false) as cancelled
      from current_orders where created_at is not null),
named as (
    select order_date, cancelled, 'country' as dimension, case when c.customer_id is null then 'unknown' else c.country end as value
    from o left join cust c using (customer_id)
    union all select order_date, cancelled, 'payment_method', a.method_name from o left join attempt a using (order_id)
    union all select order_date, cancelled, 'channel', coalesce(t.channel, 'direct') from o left join touch t using (session_id)
    union all select order_date, cancelled, 'category', g.category_name from o left join categories g using (order_id)),
daily as (select order_date, dimension, value, count(*) as orders, count(*) filter (cancelled) as cancelled_orders from named group by 1, 2, 3),
rated as (select *, cancelled_orders / orders::double as rate,
                 sum(cancelled_orders) over same / (sum(orders) over same)::double as typical
          from daily window same as (partition by dimension, value))
select order_date, dimension, value, orders, cancelled_orders, rate, typical, rate / nullif(typical, 0) from rated
