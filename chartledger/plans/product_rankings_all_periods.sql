-- Download-product ranks per grain, period and market, without header test.
with facts as (
    select distinct 'W' as grain, * from week_facts where app_id = 12 and channel_id in (641, 645)
    union all
    select distinct 'M' as grain, * from month_facts where app_id = 12 and channel_id in (641, 645)
),
sums as (
    select f.grain, f.period_key, f.country_id, a.product_id,
           sum(f.units) as units, sum(coalesce(f.revenue, 0)) as revenue
    from facts f
    join articles a on a.country_id = f.country_id and a.app_id = f.app_id and a.article_id = f.article_id
    join retailers r on r.country_id = f.country_id and r.app_id = f.app_id and r.retailer_id = f.retailer_id
    where a.feed = 'D' and a.run = 'DWN' and a.source is distinct from 'MA'
    group by all
)
select grain, period_key, country_id, product_id,
       cast(row_number() over (partition by grain, period_key, country_id order by units desc, product_id)
            as integer) as rank,
       cast(units as decimal(18,4)) as units, cast(revenue as decimal(18,4)) as revenue
from sums
