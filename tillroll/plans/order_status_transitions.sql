-- Moves between order statuses across consecutive versions, with exact medians (DuckDB).
with v as (
    select *, lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) as folded from (select distinct * from shop_orders where updated_at is not null)),
moves as (
    select order_id, folded as from_status, lead(folded) over w as to_status, lead(updated_at) over w - updated_at as gap,
        lead(1) over w as has_next
    from v window w as (partition by order_id order by updated_at, payment_status nulls first, status nulls first, total nulls first,
        created_at nulls first, customer_id nulls first, session_id nulls first))
select from_status, to_status, count(*), count(distinct order_id), quantile_cont(epoch(gap) / 3600, 0.5)
from moves where has_next = 1 group by 1, 2
