with sold as (
    select distinct f.*, case when r.region_id = 1097 then 1760 else r.region_id end as region_id, a.distributor, a.label, a.product_id
    from month_facts f
    join articles a on a.country_id = f.country_id and a.app_id = f.app_id and a.article_id = f.article_id
    join retailers r on r.country_id = f.country_id and r.app_id = f.app_id and r.retailer_id = f.retailer_id
    where f.app_id = 12 and a.source is distinct from 'MA' and a.is_non_music = 0
      and (f.country_id <> 1054 or r.panel_group not in (243, 361, 2))
), leveled as (
    select period_key, country_id, channel_id, level, case when level >= 1 then region_id end as region_id,
           case when level >= 2 then distributor end as distributor, case when level >= 3 then label end as label,
           units, revenue, product_id
    from sold cross join (select unnest([0, 1, 2, 3]) as level)
)
select period_key, country_id, channel_id, level, region_id, distributor, label,
       cast(sum(coalesce(units, 0)) as decimal(18,4)) as units, cast(sum(coalesce(revenue, 0)) as decimal(18,4)) as revenue,
       count(distinct product_id) as products
from leveled
group by period_key, country_id, channel_id, level, region_id, distributor, label
