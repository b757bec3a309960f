with facts as (
    select 'T' as grain, * from (select distinct * from day_facts where app_id = 12)
    union all select 'W', * from (select distinct * from week_facts where app_id = 12)
    union all select 'M', * from (select distinct * from month_facts where app_id = 12)
), sold as (
    select grain, period_key, country_id, case when channel_id in (646, 647) then 'S' else sales_feed end as feed,
           loaded_at as arrived, coalesce(units, 0) as units, coalesce(revenue, 0) as revenue
    from facts
), events as (
    select *, row_number() over (partition by grain, period_key, country_id, feed order by loaded_at) as load_no
    from (select distinct grain, period_key, country_id, feed, loaded_at from loads where app_id = 12)
), placed as (
    select s.*, (select min(e.loaded_at) from events e where e.grain = s.grain and e.period_key = s.period_key
                 and e.country_id = s.country_id and e.feed = s.feed and e.loaded_at >= s.arrived) as loaded_at
    from sold s
)
select e.grain, e.period_key, e.country_id, e.feed, e.loaded_at, e.load_no, count(p.arrived) as n_rows,
       cast(coalesce(sum(p.units), 0) as decimal(18,4)) as units, cast(coalesce(sum(p.revenue), 0) as decimal(18,4)) as revenue
from events e left join placed p using (grain, period_key, country_id, feed, loaded_at)
group by all
union all
select grain, period_key, country_id, feed, null, null, count(*), cast(sum(units) as decimal(18,4)), cast(sum(revenue) as decimal(18,4))
from placed where loaded_at is null
group by all
