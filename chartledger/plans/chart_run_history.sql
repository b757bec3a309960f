-- The career of every title, from self-joins over numbered editions.
with latest as (
    select distinct on (country, chart_id, year, week) edition_id, country, chart_id, year, week
    from chart_editions where kind = 'CHART' and grain = 'W' and year <> 0
    order by country, chart_id, year, week, released_at desc nulls last, edition_id desc
),
e as (select *, dense_rank() over (partition by country, chart_id order by year, week) as no from latest),
p as (
    select e.country, e.chart_id, e.year, e.week, e.no, trim(c.code) as code, min(try_cast(trim(c.position) as integer)) as position
    from chart_entries c join e using (edition_id)
    where try_cast(trim(c.position) as integer) is not null and c.code is not null
    group by all
)
select p.country, p.chart_id, p.year, p.week, p.code, p.position,
       max(case when q.no = p.no - 1 then q.position end) as last_position,
       min(q.position) as peak_position, count(*) as weeks_on_chart, min(q.year * 100 + q.week) as first_week,
       count(*) filter (not exists (
           select 1 from p r where r.country = q.country and r.chart_id = q.chart_id and r.code = q.code and r.no = q.no - 1)) as run_no
from p join p q on q.country = p.country and q.chart_id = p.chart_id and q.code = p.code and q.no <= p.no
group by p.country, p.chart_id, p.year, p.week, p.code, p.position
