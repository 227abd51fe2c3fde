-- Live orders and revenue per cleaned customer country (DuckDB).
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
cust as (select customer_id, case when c is null or lower(c) in ('', 'n/a') then 'N/A' else c end as country
         from (select customer_id, regexp_replace(country, '^\s+|\s+$', '', 'g') as c from shop_customers)),
o as (select o.customer_id, o.total, case when k.customer_id is null then 'unknown' else k.country end as country
      from current_orders o left join cust k on k.customer_id = o.customer_id
      where lower(o.status) <> 'cancelled'),
g as (select country, count(distinct customer_id) as customers, count(*) as orders, sum(total) as revenue
      from o group by 1)
select country, customers, orders, revenue, revenue::double / nullif(sum(revenue) over (), 0) from g
