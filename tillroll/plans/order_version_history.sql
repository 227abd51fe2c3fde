-- Distinct order versions with validity intervals (DuckDB).
with v as (select distinct * from shop_orders where updated_at is not null),
n as (select *, row_number() over w as version_no, lead(updated_at) over w as valid_to,
             lead(1) over w is null as is_current
      from v window w as (partition by order_id order by updated_at, payment_status nulls first, status nulls first,
                          total nulls first, created_at nulls first, customer_id nulls first, session_id nulls first))
select order_id, version_no::int, status, payment_status, total, customer_id, session_id, created_at,
       updated_at, valid_to, is_current from n
