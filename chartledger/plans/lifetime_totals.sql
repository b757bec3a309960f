-- All-history units and revenue per country, product and channel.
with rows_all as (
    select distinct f.*, a.product_id
    from week_facts f
    join articles a on a.country_id = f.country_id and a.app_id = f.app_id and a.article_id = f.article_id
    where f.app_id = 12 and a.feed = f.sales_feed
)
select country_id, product_id, channel_id,
       cast(sum(units) as decimal(18,4)) as units, cast(sum(coalesce(revenue, 0)) as decimal(18,4)) as revenue,
       min(period_key) as first_week, max(period_key) as last_week
from rows_all group by country_id, product_id, channel_id
