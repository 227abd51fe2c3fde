-- Feed rows failing validation with the first rule broken (DuckDB).
select * from (
    select *, case
        when customer_id is null then 'missing_customer'
        when created_at is null then 'missing_created_at'
        when updated_at is null then 'missing_updated_at'
        when updated_at < created_at then 'updated_before_created'
        when status is null or lower(regexp_replace(status, '^\s+|\s+$', '', 'g'))
             not in ('placed', 'paid', 'packed', 'shipped', 'delivered', 'cancelled') then 'unknown_status'
        when total < 0 then 'negative_total' end as rule
    from shop_orders) where rule is not null
