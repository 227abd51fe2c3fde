-- One row per clean order line with its order, product, customer, channel and share of refunds (DuckDB).
with current_orders as (
    select * from shop_orders qualify row_number() over (
        partition by order_id order by updated_at desc nulls last, payment_status desc nulls last, status desc nulls last,
            total desc nulls last, created_at desc nulls last, customer_id desc nulls last, session_id desc nulls last) = 1),
cust as (select customer_id, case when c is null or lower(c) in ('', 'n/a') then 'N/A' else c end as country
         from (select customer_id, regexp_replace(country, '^\s+|\s+$', '', 'g') as c from shop_customers)),
touch as (select session_id, channel from marketing_touches where session_id is not null
          qualify row_number() over (partition by session_id order by touched_at nulls last, touch_id) = 1),
lines as (select distinct *, qty * unit_price as value from order_lines),
refunded as (select order_id, sum(amount) as amount from refunds group by 1),
weights as (select order_id, sum(value) as weight from lines group by 1)
select l.order_id, l.line_no, o.created_at::date, o.customer_id,
    case when c.customer_id is null then 'unknown' else c.country end, coalesce(t.channel, 'direct'),
    lower(regexp_replace(o.status, '^\s+|\s+$', '', 'g')), o.payment_status, l.variant_id, v.product_id, v.category_name,
    l.qty, l.unit_price, l.value, l.line_total,
    coalesce(r.amount::double * l.value::double / nullif(w.weight, 0)::double, 0)
from lines l
left join current_orders o using (order_id)
left join cust c on c.customer_id = o.customer_id
left join touch t on t.session_id = o.session_id
left join catalog_variants v on v.variant_id = l.variant_id
left join refunded r on r.order_id = l.order_id
left join weights w on w.order_id = l.order_id
