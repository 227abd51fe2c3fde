-- Customers, revenue and their shares per lifetime-value tier (DuckDB).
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
c as (select customer_id, sum(total) as rev from current_orders
      where lower(status) <> 'cancelled' and customer_id is not null group by 1),
b as (select case when rev >= 20000 then '20000+' when rev >= 5000 then '5000-19999'
                  when rev >= 1000 then '1000-4999' else '0-999' end as bucket, rev from c),
g as (select bucket, count(*) as customers, sum(rev) as revenue from b group by 1)
select bucket, customers, customers::double / sum(customers) over (), revenue,
       revenue::double / nullif(sum(revenue) over (), 0) from g
