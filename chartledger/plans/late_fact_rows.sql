-- Fact rows loaded after their period's first load (stream loads count for
-- digital facts), per grain, period, market and feed.
with facts as (
    select distinct 'T' as grain, * from day_facts
    union all
    select distinct 'W' as grain, * from week_facts
),
first_load as (
    select grain, period_key, country_id, case when feed = 'S' then 'D' else feed end as sales_feed,
           min(loaded_at) as first_loaded_at
    from loads group by all
)
select f.grain, f.period_key, f.country_id, f.sales_feed,
       count(*) as late_rows,
       cast(sum(f.units) as decimal(18,4)) as late_units,
       cast(coalesce(sum(coalesce(f.revenue, 0)), 0) as decimal(18,4)) as late_revenue
from facts f
left join first_load l on l.grain = f.grain and l.period_key = f.period_key
                      and l.country_id = f.country_id and l.sales_feed = f.sales_feed
where l.first_loaded_at is null or f.loaded_at > l.first_loaded_at
group by f.grain, f.period_key, f.country_id, f.sales_feed
