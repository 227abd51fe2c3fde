-- Delivery time statistics and late rate per carrier and shipping method (DuckDB).
with d as (select carrier, shipping_method, date_diff('day', shipped_at::date, delivered_at::date) as days
           from shipments where delivered_at is not null)
select carrier, shipping_method, count(*), avg(days),
       quantile_cont(days, 0.5), quantile_cont(days, 0.9),
       count(*) filter (where days > 5), (count(*) filter (where days > 5))::double / count(*)
from d group by 1, 2
