-- Lifetime orders and revenue per customer, value tier and the tier's revenue share (DuckDB).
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
c as (
    select customer_id, min(created_at)::date as f, max(created_at)::date as l, count(*) as n, sum(total) as rev
    from current_orders where lower(status) <> 'cancelled' and customer_id is not null group by 1),
b as (select *, case when rev >= 20000 then '20000+' when rev >= 5000 then '5000-19999'
                     when rev >= 1000 then '1000-4999' else '0-999' end as bucket from c)
select customer_id, f, l, n, rev, rev::double / n, bucket,
       (sum(rev) over (partition by bucket))::double / nullif(sum(rev) over (), 0)
from b
