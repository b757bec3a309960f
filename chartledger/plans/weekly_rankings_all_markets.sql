-- Weekly product rankings of the three markets for one week; the panel rule
-- applies to Germany only; headerless products drop after ranking.
with facts as (
    select distinct * from week_facts
    where period_key = {week} and country_id in (1054, 1013, 1041) and app_id = 12 and channel_id in (641, 645)
),
sums as (
    select f.country_id, a.product_id, sum(f.units) as units, sum(coalesce(f.revenue, 0)) as revenue
    from facts f
    join articles a on a.country_id = f.country_id and a.app_id = f.app_id and a.article_id = f.article_id
    join retailers r on r.country_id = f.country_id and r.app_id = f.app_id and r.retailer_id = f.retailer_id
    where a.feed = 'D' and a.run = 'DWN' and a.source is distinct from 'MA'
      and (f.country_id <> 1054 or (r.panel_group is not null and r.panel_group not in (240, 243, 2)))
    group by all
),
ranked as (
    select *, row_number() over (partition by country_id order by units desc, product_id) as rank from sums
),
hdr as (
    select distinct country_id, substr(article_id, 2) as product_id from articles
    where app_id = 12 and is_product_header = 1
)
select r.country_id, cast(r.rank as integer) as rank, r.product_id,
       cast(r.units as decimal(18,4)) as units, cast(r.revenue as decimal(18,4)) as revenue
from ranked r join hdr h on h.country_id = r.country_id and h.product_id = r.product_id
