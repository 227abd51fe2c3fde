-- Raw event rows, late arrivals, largest delay and repeats per event date (DuckDB).
select occurred_at::date, count(*),
       count(*) filter (where epoch_us(received_at - occurred_at) / 1e6 > 600),
       max(epoch_us(received_at - occurred_at) / 1e6), count(*) - count(distinct event_id)
from session_events where occurred_at is not null and received_at is not null group by 1
