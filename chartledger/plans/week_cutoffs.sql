-- Per loaded day, market and weekly-loaded feed: the cutoff week for
-- since-release history and that week's last day.
with days as (
    select distinct country_id, period_key from loads where grain = 'T' and app_id = 12
),
loaded as (
    select country_id, feed, max(period_key) as loaded_week from loads
    where grain = 'W' and app_id = 12 and feed in ('P', 'I', 'D', 'S')
    group by 1, 2
),
weeks as (
    select distinct country_id, period_key, start_date, end_date from chart_weeks where app_id = 12
),
held as (
    select d.period_key, d.country_id, w.period_key as held_week
    from days d join weeks w
      on w.country_id = d.country_id
     and try_strptime(cast(d.period_key as varchar), '%Y%m%d')::date - 6 between w.start_date and w.end_date
)
select h.period_key, h.country_id, l.feed, least(h.held_week, l.loaded_week) as cutoff_week, e.end_date as week_end
from held h
join loaded l on l.country_id = h.country_id
left join weeks e on e.country_id = h.country_id and e.period_key = least(h.held_week, l.loaded_week)
