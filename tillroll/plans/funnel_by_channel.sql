-- Sessions per funnel stage since 2026-04-19 and step rates per first-touch channel (DuckDB).
with events as (
    select * exclude (rn) from (
        select *, row_number() over (partition by event_id
            order by received_at nulls first, occurred_at nulls first, event_type nulls first,
                     session_id nulls first, variant_id nulls first) as rn
        from session_events) where rn = 1
),
first_touch as (
    select session_id, channel from (
        select *, row_number() over (partition by session_id order by touched_at nulls last, touch_id) as rn
        from marketing_touches where session_id is not null) where rn = 1
),
c as (
    select coalesce(f.channel, 'direct') as channel,
           count(distinct e.session_id) as sessions,
           count(distinct case when e.event_type = 'product_view' then e.session_id end) as v,
           count(distinct case when e.event_type = 'add_to_cart' then e.session_id end) as a,
           count(distinct case when e.event_type = 'begin_checkout' then e.session_id end) as b,
           count(distinct case when e.event_type = 'purchase' then e.session_id end) as p
    from events e left join first_touch f using (session_id)
    where e.occurred_at >= timestamp '2026-04-19 00:00:00' and e.session_id is not null
    group by 1
)
select channel, sessions, v, a, b, p,
       a::double / nullif(v, 0), b::double / nullif(a, 0), p::double / nullif(b, 0), p::double / nullif(sessions, 0)
from c
