-- Carting sessions per day and those that never purchased (DuckDB).
with events as (
    select * exclude (rn) from (
        select *, row_number() over (partition by event_id
            order by received_at nulls first, occurred_at nulls first, event_type nulls first,
                     session_id nulls first, variant_id nulls first) as rn
        from session_events) where rn = 1
),
s as (select session_id, min(occurred_at)::date as d, bool_or(event_type = 'add_to_cart') as cart,
             bool_or(event_type = 'purchase') as bought
      from events where session_id is not null group by 1)
select d, count(*), count(*) filter (where not bought), (count(*) filter (where not bought))::double / count(*)
from s where cart group by 1
