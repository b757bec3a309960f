-- Regional report of one day: work-region pairs ranked by combined revenue,
-- described by the work header.
with facts as (
    select distinct * from day_facts
    where period_key = {day} and country_id = 1054 and app_id = 12 and channel_id in (641, 645)
),
matched as (
    select a.work_id,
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
),
sums as (
    select work_id, region_id,
           coalesce(sum(units) filter (where side = 'phys'), 0) as phys_units,
           coalesce(sum(revenue) filter (where side = 'phys'), 0) as phys_revenue,
           coalesce(sum(units) filter (where side = 'dl'), 0) as dl_units,
           coalesce(sum(revenue) filter (where side = 'dl'), 0) as dl_revenue
    from matched where side is not null group by all
),
ranked as (
    select *, row_number() over (order by phys_revenue + dl_revenue desc, work_id, region_id) as rank from sums
),
hdr_ids as (
    select work_id, min(article_id) as article_id from articles
    where country_id = 1054 and app_id = 12 and is_work_header = 1 and run in ('DE', 'DWN')
    group by work_id
),
hdr as (
    select h.work_id, a.ean, a.title, a.artist, a.format, a.genre, a.firm_code, a.distributor, a.label,
           a.release_date_raw, a.archive_no
    from hdr_ids h join articles a on a.country_id = 1054 and a.app_id = 12 and a.article_id = h.article_id
),
names as (select region_id, min(region_name) as region_name from retailers where country_id = 1054 group by 1)
select cast(t.rank as integer) as rank, t.work_id, t.region_id, n.region_name, h.ean, h.title, h.artist,
       h.format, h.genre, h.firm_code, h.distributor, h.label, trim(h.release_date_raw) as release_date,
       h.archive_no,
       cast(t.phys_revenue as decimal(18,4)) as phys_revenue, cast(t.dl_revenue as decimal(18,4)) as dl_revenue,
       cast(t.phys_units as decimal(18,4)) as phys_units, cast(t.dl_units as decimal(18,4)) as dl_units
from ranked t join hdr h on h.work_id = t.work_id
left join names n on n.region_id = t.region_id
