-- Physical and download sales per German work and merged region, every day.
with facts as (
    select distinct * from day_facts
    where country_id = 1054 and app_id = 12 and channel_id in (641, 645)
),
matched as (
    select f.period_key, a.work_id,
           case when r.region_id = 1097 then 1760 else r.region_id end as region_id,
           case when f.channel_id = 641 and f.sales_feed = 'P' and a.feed = 'P' and a.run = 'DE' then 'phys'
                when f.channel_id = 645 and f.sales_feed = 'D' and a.feed = 'D' and a.run = 'DWN' then 'dl'
           end as side,
           f.units, coalesce(f.revenue, 0) as revenue
    from facts f
    join articles a on a.country_id = f.country_id and a.app_id = f.app_id and a.article_id = f.article_id
    join retailers r on r.country_id = f.country_id and r.app_id = f.app_id and r.retailer_id = f.retailer_id
    where a.source is distinct from 'MA' and a.is_non_music = 0 and a.work_id is not null
      and a.work_id <> '' and a.work_id <> '0'
      and r.panel_group is not null and r.panel_group not in (243, 361, 2)
)
select period_key, work_id, region_id,
       cast(coalesce(sum(units) filter (where side = 'phys'), 0) as decimal(18,4)) as phys_units,
       cast(coalesce(sum(revenue) filter (where side = 'phys'), 0) as decimal(18,4)) as phys_revenue,
       cast(coalesce(sum(units) filter (where side = 'dl'), 0) as decimal(18,4)) as dl_units,
       cast(coalesce(sum(revenue) filter (where side = 'dl'), 0) as decimal(18,4)) as dl_revenue
from matched where side is not null
group by all
