-- Distinct order lines with their copies and reused line numbers flagged (DuckDB).
with d as (select order_id, line_no, variant_id, qty, unit_price, line_total, count(*) as copies
           from order_lines group by all)
select *, count(*) over (partition by order_id, line_no) > 1 as key_conflict from d
