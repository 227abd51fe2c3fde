-- Sessions viewing and carting each variant (DuckDB).
with events as (
    select * exclude (rn) from (
        select *, row_number() over (partition by event_id
            order by received_at nulls first, occurred_at nulls first, event_type nulls first,
                     session_id nulls first, variant_id nulls first) as rn
        from session_events) where rn = 1
),
x as (select 1)
select e.variant_id, v.product_id,
       count(distinct case when event_type = 'product_view' then session_id end) as vs,
       count(distinct case when event_type = 'add_to_cart' then session_id end) as cs,
       (count(distinct case when event_type = 'add_to_cart' then session_id end))::double
         / nullif(count(distinct case when event_type = 'product_view' then session_id end), 0)
from events e left join catalog_variants v using (variant_id)
where e.variant_id is not null and session_id is not null and event_type in ('product_view', 'add_to_cart')
group by 1, 2
