-- A chart's positions of one week with the week's physical and download sales.
with eds as (
    select edition_id from chart_editions
    where country = 'DE' and kind = 'CHART' and grain = 'W' and chart_id = {chart} and year * 100 + week = {week}
),
entries as (
    select e.*, try_cast(trim(e.position) as integer) as pos, replace(e.code, 'A', '') as key
    from chart_entries e join eds using (edition_id)
),
facts as (
    select distinct f.*, a.archive_no, a.feed, a.run, a.source, a.is_non_music, a.ean, a.format, a.genre,
           (r.retailer_id is not null) as in_panel
    from week_facts f
    join articles a on a.country_id = f.country_id and a.app_id = f.app_id and a.article_id = f.article_id
    left join retailers r on r.country_id = f.country_id and r.app_id = f.app_id and r.retailer_id = f.retailer_id
         and r.panel_group is not null and r.panel_group not in (240, 243, 2)
    where f.period_key = {week} and f.country_id = 1054 and f.app_id = 12 and f.channel_id in (641, 645)
      and a.archive_no is not null and {segment}
),
flagged as (
    select *, (feed = 'P' and run = 'DE' and coalesce(source, '') <> 'MA' and is_non_music = 0 and in_panel) as phys,
              (feed = 'D' and run = 'DWN') as dl,
              coalesce(revenue, 0) as rev
    from facts
),
sales as (
    select archive_no,
           round(coalesce(sum(units) filter (where phys), 0), 0) as phys_units,
           coalesce(sum(rev) filter (where phys), 0) as phys_revenue,
           coalesce(sum(round(units, 0)) filter (where dl), 0) as dl_units,
           coalesce(sum(rev) filter (where dl), 0) as dl_revenue,
           min(ean) filter (where phys) as ean, min(format) filter (where phys) as format,
           min(genre) filter (where phys) as genre
    from flagged where phys or dl group by archive_no
)
select e.pos as position, e.code, s.ean, e.title, e.artist,
       cast(coalesce(s.phys_units, 0) as decimal(18,4)) as phys_units,
       cast(coalesce(s.phys_revenue, 0) as decimal(18,4)) as phys_revenue,
       cast(coalesce(s.dl_units, 0) as decimal(18,4)) as dl_units,
       cast(coalesce(s.dl_revenue, 0) as decimal(18,4)) as dl_revenue,
       coalesce(nullif(e.label, ''), e.alt_label) as label, s.format, s.genre,
       cast(coalesce(s.phys_units, 0) + coalesce(s.dl_units, 0) as decimal(18,4)) as units,
       cast(coalesce(s.phys_revenue, 0) + coalesce(s.dl_revenue, 0) as decimal(18,4)) as revenue
from entries e left join sales s on s.archive_no = e.key
where e.pos is not null and e.pos <= {n}
