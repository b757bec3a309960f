-- Units per work and chart week from the release week on.
with a as (
    select * from articles where app_id = 12 and (source is null or source <> 'MA') and is_non_music = 0
      and work_id is not null and work_id <> '0'
),
r as (
    select country_id, work_id, min(cast(try_strptime(release_date_raw, '%Y%m%d') as date)) as day from a
    where regexp_full_match(release_date_raw, '[0-9]{8}') group by 1, 2
),
s as (
    select r.country_id, r.work_id, w.period_key as start
    from r join chart_weeks w on w.country_id = r.country_id and w.app_id = 12 and r.day between w.start_date and w.end_date
),
f as (select distinct * from week_facts where app_id = 12),
last as (select country_id, max(period_key) as newest from f group by 1),
sold as (
    select country_id, a.work_id, period_key,
           sum(case when channel_id = 641 then units else 0 end) as phys, sum(case when channel_id = 645 then units else 0 end) as dl,
           sum(case when channel_id in (646, 647) then units else 0 end) as stream
    from f join a using (country_id, app_id, article_id) group by 1, 2, 3
),
g as (
    select s.country_id, s.work_id, w.period_key, coalesce(phys, 0) as phys_units, coalesce(dl, 0) as dl_units,
           coalesce(stream, 0) as stream_units
    from s join last using (country_id)
    join chart_weeks w on w.country_id = s.country_id and w.app_id = 12 and w.period_key between s.start and last.newest
    left join sold on sold.country_id = s.country_id and sold.work_id = s.work_id and sold.period_key = w.period_key
)
select country_id, work_id, row_number() over c as week_no, period_key, phys_units, dl_units, stream_units,
       sum(phys_units) over c as total_phys_units, sum(dl_units) over c as total_dl_units, sum(stream_units) over c as total_stream_units
from g window c as (partition by country_id, work_id order by period_key)
