-- Weekly facts against the sum of their seven days, for chart weeks that lie
-- wholly inside the span of daily facts.
with days as (
    select distinct *, try_strptime(cast(period_key as varchar), '%Y%m%d')::date as d from day_facts
),
span as (select min(d) as lo, max(d) as hi from days where d is not null),
day_weeks as (
    select cast(isoyear(d + 3) * 100 + week(d + 3) as integer) as wk,
           cast(d + 3 - cast(isodow(d + 3) - 1 as integer) as date) as monday, *
    from days where d is not null
),
full_weeks as (
    select distinct wk from day_weeks, span
    where monday - 3 >= span.lo and monday + 3 <= span.hi
),
d as (
    select wk as period_key, country_id, app_id, channel_id, sales_feed,
           sum(units) as day_units, coalesce(sum(coalesce(revenue, 0)), 0) as day_revenue
    from day_weeks where wk in (select wk from full_weeks) group by all
),
w as (
    select period_key, country_id, app_id, channel_id, sales_feed,
           sum(units) as week_units, coalesce(sum(coalesce(revenue, 0)), 0) as week_revenue
    from (select distinct * from week_facts) where period_key in (select wk from full_weeks) group by all
),
j as (
    select coalesce(w.period_key, d.period_key) as period_key, coalesce(w.country_id, d.country_id) as country_id,
           coalesce(w.app_id, d.app_id) as app_id, coalesce(w.channel_id, d.channel_id) as channel_id,
           coalesce(w.sales_feed, d.sales_feed) as sales_feed,
           coalesce(w.week_units, 0) as week_units, coalesce(d.day_units, 0) as day_units,
           coalesce(w.week_revenue, 0) as week_revenue, coalesce(d.day_revenue, 0) as day_revenue
    from w full join d on w.period_key = d.period_key and w.country_id = d.country_id and w.app_id = d.app_id
                     and w.channel_id = d.channel_id and w.sales_feed = d.sales_feed
)
select period_key, country_id, app_id, channel_id, sales_feed,
       cast(week_units as decimal(18,4)) as week_units, cast(day_units as decimal(18,4)) as day_units,
       cast(week_units - day_units as decimal(18,4)) as diff_units,
       cast(week_revenue as decimal(18,4)) as week_revenue, cast(day_revenue as decimal(18,4)) as day_revenue,
       cast(week_revenue - day_revenue as decimal(18,4)) as diff_revenue
from j
