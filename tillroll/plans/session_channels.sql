-- Each session's first marketing touch (DuckDB).
select session_id, channel, touch_id, touched_at from (
    select *, row_number() over (partition by session_id order by touched_at nulls last, touch_id) as rn
    from marketing_touches where session_id is not null) where rn = 1
