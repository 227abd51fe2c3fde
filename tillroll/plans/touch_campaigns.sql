-- Each touch's campaign by id, else by normalised legacy slug (DuckDB).
with c as (select campaign_id, campaign_name,
                  lower(regexp_replace(regexp_replace(legacy_slug, '(%20|\s)+$', ''), '^\s+', '')) as slug
           from marketing_campaigns),
s as (select slug, arg_min(campaign_id, campaign_id) as cid, arg_min(campaign_name, campaign_id) as cname
      from c where slug is not null group by 1),
t as (select touch_id, campaign_id,
             lower(regexp_replace(regexp_replace(utm_campaign, '(%20|\s)+$', ''), '^\s+', '')) as slug
      from marketing_touches)
select t.touch_id, coalesce(i.campaign_id, s.cid),
       case when i.campaign_id is not null then i.campaign_name else s.cname end,
       case when i.campaign_id is not null then 'id' when s.cid is not null then 'slug' end
from t left join marketing_campaigns i on i.campaign_id = t.campaign_id left join s on s.slug = t.slug
