-- Average download price per article and week or month.
with facts as (
    select distinct 'W' as grain, * from week_facts where app_id = 12 and channel_id = 645
    union all
    select distinct 'M' as grain, * from month_facts where app_id = 12 and channel_id = 645
),
sums as (
    select f.grain, f.period_key, f.country_id, f.article_id,
           sum(f.units) as units, sum(coalesce(f.revenue, 0)) as revenue
    from facts f
    join articles a on a.country_id = f.country_id and a.app_id = f.app_id and a.article_id = f.article_id
    group by all
)
select grain, period_key, country_id, article_id,
       cast(units as decimal(18,4)) as units, cast(revenue as decimal(18,4)) as revenue,
       {price} as avg_price
from sums
