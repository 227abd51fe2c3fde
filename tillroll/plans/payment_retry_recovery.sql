-- Orders whose first payment attempt failed: recoveries per first method (DuckDB).
with a as (select *, row_number() over (partition by order_id order by attempted_at, transaction_id) as rn,
                  count(*) over (partition by order_id) as n
           from payment_attempts where order_id is not null and attempted_at is not null),
first as (select order_id, method_name, n from a where rn = 1 and lower(status) = 'failed'),
win as (select order_id, method_name from (
            select *, row_number() over (partition by order_id order by attempted_at, transaction_id) as r2
            from a where lower(status) = 'succeeded') where r2 = 1)
select f.method_name, count(*), count(w.order_id), count(w.order_id)::double / count(*), avg(f.n),
       count(*) filter (where w.order_id is not null and w.method_name is distinct from f.method_name)
from first f left join win w using (order_id) group by 1
