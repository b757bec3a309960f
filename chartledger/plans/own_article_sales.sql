-- Article sums of one period, one row per recipient and owned article.
with facts as (
    select distinct * from {facts}
    where period_key = {period} and country_id = {country} and app_id = 12 and channel_id in ({channels})
),
sums as (
    select f.period_key, a.article_id, a.isrc, a.artist, a.title, a.format_id, a.firm_code, a.display_code,
           sum(f.units) as units, sum(coalesce(f.revenue, 0)) as revenue
    from facts f
    join articles a on a.country_id = f.country_id and a.app_id = f.app_id and a.article_id = f.article_id
    join retailers r on r.country_id = f.country_id and r.app_id = f.app_id and r.retailer_id = f.retailer_id
    where a.feed = 'D' and a.run = 'DWN' and coalesce(a.source, '') <> 'MA' and {panel}
    group by all
),
owners as (
    select distinct recipient, trim(code) as code from ownership where key_kind = '{kind}'
)
select o.recipient, s.period_key, s.article_id, s.isrc, s.artist, s.title, s.format_id, s.firm_code,
       s.display_code, cast(s.units as decimal(18,4)) as units, cast(s.revenue as decimal(18,4)) as revenue,
       cast(case when s.units = 0 then 0 else s.revenue / s.units end as decimal(18,4)) as avg_price
from sums s join owners o on o.code = {code}
