-- Product ranking of one period: sums per product, rank over all products,
-- header attributes attached afterwards, line numbers over the survivors.
with facts as (
    select distinct * from {facts}
    where period_key = {period} and country_id = {country} and app_id = 12
      and channel_id in ({channels})
),
matched as (
    select f.period_key, a.product_id, f.units, coalesce(f.revenue, 0) as revenue
    from facts f
    join articles a on a.country_id = f.country_id and a.app_id = f.app_id and a.article_id = f.article_id
    join retailers r on r.country_id = f.country_id and r.app_id = f.app_id and r.retailer_id = f.retailer_id
    where a.feed = 'D' and a.run = 'DWN' and coalesce(a.source, '') <> 'MA' and {panel}
),
sums as (
    select period_key, product_id, sum(units) as units, sum(revenue) as revenue
    from matched group by period_key, product_id
),
ranked as (
    select *, row_number() over (order by units desc, product_id asc nulls last) as rank from sums
),
header_ids as (
    select substr(article_id, 2) as pid, min(article_id) as article_id
    from articles
    where country_id = {country} and app_id = 12 and is_product_header = 1
    group by 1
),
headers as (
    select h.pid, a.isrc, a.artist, a.title, a.label, a.distributor_short, a.archive_no, a.firm_code{header_extra}
    from header_ids h
    join articles a on a.country_id = {country} and a.app_id = 12 and a.article_id = h.article_id
)
select r.period_key, cast(r.rank as integer) as rank,
       cast(row_number() over (order by r.rank) as integer) as line_no,
       r.product_id, h.isrc, h.artist, h.title, h.label, h.distributor_short, h.archive_no, h.firm_code,
       cast(r.units as decimal(18,4)) as units, cast(r.revenue as decimal(18,4)) as revenue,
       cast(case when r.units = 0 then 0 else r.revenue / r.units end as decimal(18,4)) as avg_price{select_extra}
from ranked r join headers h on h.pid = r.product_id
