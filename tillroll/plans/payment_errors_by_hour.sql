-- Failures per method, hour and error code, with method share and hourly attempts (DuckDB).
with a as (select * from payment_attempts where attempted_at is not null),
f as (select method_name, hour(attempted_at) as h, error_code, count(*) as failures
      from a where lower(status) = 'failed' group by all),
h as (select method_name, hour(attempted_at) as h, count(*) as attempts from a group by all)
select f.method_name, f.h::int, f.error_code, f.failures,
       f.failures::double / sum(f.failures) over (partition by f.method_name), h.attempts
from f join h on f.method_name is not distinct from h.method_name and f.h = h.h
