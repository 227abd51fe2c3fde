-- One row per web session with its event summary and first-touch channel (DuckDB).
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
e as (select session_id, count(*) as n, min(occurred_at) as f, max(occurred_at) as l,
             bool_or(event_type = 'product_view') as v, bool_or(event_type = 'add_to_cart') as c,
             bool_or(event_type = 'begin_checkout') as b, bool_or(event_type = 'purchase') as p
      from events where session_id is not null group by 1)
select s.session_id, s.customer_id, s.started_at, s.device, coalesce(e.n, 0), e.f, e.l,
       coalesce(e.v, false), coalesce(e.c, false), coalesce(e.b, false), coalesce(e.p, false),
       coalesce(t.channel, 'direct')
from web_sessions s left join e using (session_id) left join first_touch t using (session_id)
