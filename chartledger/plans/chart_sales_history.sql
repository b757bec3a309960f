-- Every German weekly chart edition (years other than 0, weeks with weekly
-- facts) joined to the week's sales of each entry's title in the chart's
-- segment; no position cut.
with eds as (
    select edition_id, chart_id, year, week, cast(year * 100 + week as integer) as period_key
    from chart_editions
    where country = 'DE' and kind = 'CHART' and grain = 'W' and year <> 0
      and year * 100 + week in (select distinct period_key from week_facts)
),
entries as (
    select d.edition_id, d.chart_id, d.year, d.week, d.period_key, e.code,
           try_cast(trim(e.position) as integer) as pos, replace(e.code, 'A', '') as key
    from chart_entries e join eds d using (edition_id)
),
facts as (
    select distinct f.*, a.archive_no, a.feed, a.run, a.source, a.is_non_music, a.main_format, a.is_compilation,
           a.media, (r.retailer_id is not null) as in_panel
    from week_facts f
    join articles a on a.country_id = f.country_id and a.app_id = f.app_id and a.article_id = f.article_id
    left join retailers r on r.country_id = f.country_id and r.app_id = f.app_id and r.retailer_id = f.retailer_id
         and r.panel_group is not null and r.panel_group not in (240, 243, 2)
    where f.country_id = 1054 and f.app_id = 12 and f.channel_id in (641, 645) and a.archive_no is not null
),
flagged as (
    select *, (feed = 'P' and run = 'DE' and coalesce(source, '') <> 'MA' and is_non_music = 0 and in_panel) as phys,
              (feed = 'D' and run = 'DWN') as dl,
              coalesce(revenue, 0) as rev
    from facts
),
segs(chart_id) as (values (101), (102), (103), (104)),
sales as (
    select s.chart_id, f.period_key, f.archive_no,
           round(coalesce(sum(f.units) filter (where f.phys), 0), 0) as phys_units,
           coalesce(sum(f.rev) filter (where f.phys), 0) as phys_revenue,
           coalesce(sum(round(f.units, 0)) filter (where f.dl), 0) as dl_units,
           coalesce(sum(f.rev) filter (where f.dl), 0) as dl_revenue
    from flagged f join segs s on (
        case s.chart_id
          when 101 then f.main_format = 'S'
          when 102 then f.main_format = 'L'
          when 103 then f.main_format = 'L' and f.is_compilation = 1
          when 104 then f.media = 'V'
        end)
    where f.phys or f.dl
    group by all
)
select e.edition_id, e.chart_id, e.year, e.week, e.pos as position, e.code,
       cast(coalesce(s.phys_units, 0) as decimal(18,4)) as phys_units,
       cast(coalesce(s.dl_units, 0) as decimal(18,4)) as dl_units,
       cast(coalesce(s.phys_units, 0) + coalesce(s.dl_units, 0) as decimal(18,4)) as units,
       cast(coalesce(s.phys_revenue, 0) + coalesce(s.dl_revenue, 0) as decimal(18,4)) as revenue
from entries e
left join sales s on s.chart_id = e.chart_id and s.period_key = e.period_key and s.archive_no = e.key
where e.pos is not null
