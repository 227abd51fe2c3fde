-- Hours from order to first dispatch and to final delivery (DuckDB).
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
s as (select order_id, count(*) as parcels, min(shipped_at) as fs,
             case when count(delivered_at) = count(*) then max(delivered_at) end as ld
      from shipments group by 1)
select s.order_id, parcels, fs, ld,
       epoch_us(fs - o.created_at) / 3.6e9, epoch_us(ld - o.created_at) / 3.6e9
from s join current_orders o using (order_id)
