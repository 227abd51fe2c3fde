-- Attempts, failure rate and most common (code, message) per payment method (DuckDB).
with m as (
    select method_name, count(*) as attempts, count(*) filter (where lower(status) = 'failed') as failures
    from payment_attempts group by 1),
e as (
    select method_name, error_code, error_message, count(*) as n,
           row_number() over (partition by method_name order by count(*) desc,
                              error_code asc nulls first, error_message asc nulls first) as rn
    from payment_attempts where lower(status) = 'failed' group by 1, 2, 3)
select m.method_name, m.attempts, m.failures, m.failures::double / nullif(m.attempts, 0),
       e.error_code, e.error_message, e.n::double / nullif(m.failures, 0)
from m left join e on m.method_name is not distinct from e.method_name and e.rn = 1
