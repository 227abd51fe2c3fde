-- Child rows without a parent, per soft foreign key (DuckDB).
with rels as (
    select 'shop_orders.customer_id' as r, customer_id::varchar as k, customer_id::varchar in (select customer_id::varchar from shop_customers) as ok from shop_orders
    union all select 'web_sessions.customer_id', customer_id::varchar, customer_id::varchar in (select customer_id::varchar from shop_customers) from web_sessions
    union all select 'shop_orders.session_id', session_id, session_id in (select session_id from web_sessions) from shop_orders
    union all select 'session_events.session_id', session_id, session_id in (select session_id from web_sessions) from session_events
    union all select 'marketing_touches.session_id', session_id, session_id in (select session_id from web_sessions) from marketing_touches
    union all select 'order_lines.order_id', order_id::varchar, order_id in (select order_id from shop_orders) from order_lines
    union all select 'refunds.order_id', order_id::varchar, order_id in (select order_id from shop_orders) from refunds
    union all select 'return_lines.order_id', order_id::varchar, order_id in (select order_id from shop_orders) from return_lines
    union all select 'payment_attempts.order_id', order_id::varchar, order_id in (select order_id from shop_orders) from payment_attempts
    union all select 'shipments.order_id', order_id::varchar, order_id in (select order_id from shop_orders) from shipments
    union all select 'order_lines.variant_id', variant_id::varchar, variant_id in (select variant_id from catalog_variants) from order_lines
    union all select 'return_lines.variant_id', variant_id::varchar, variant_id in (select variant_id from catalog_variants) from return_lines
    union all select 'session_events.variant_id', variant_id::varchar, variant_id in (select variant_id from catalog_variants) from session_events
    union all select 'marketing_touches.campaign_id', campaign_id::varchar, campaign_id in (select campaign_id from marketing_campaigns) from marketing_touches)
select r, count(*), count(*) filter (where k is null), count(*) filter (where k is not null and not ok),
       count(distinct k) filter (where k is not null and not ok)
from rels group by 1
