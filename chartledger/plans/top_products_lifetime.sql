-- Top 5000 products of one week with their all-time units and revenue.
with rows_all as (
    select distinct f.*, a.product_id
    from week_facts f
    join articles a on a.country_id = f.country_id and a.app_id = f.app_id and a.article_id = f.article_id
    join retailers r on r.country_id = f.country_id and r.app_id = f.app_id and r.retailer_id = f.retailer_id
    where f.country_id = 1054 and f.app_id = 12 and f.channel_id = {channel} and f.sales_feed = '{feed}'
      and a.feed = '{feed}' and a.run = '{run}' and a.carrier = '{feed}' and coalesce(a.source, '') <> 'MA'
      and a.is_non_music = 0 and r.panel_group is not null and r.panel_group not in (243, 361, 2)
),
week_sums as (
    select product_id, sum(units) as units from rows_all where period_key = {week} group by product_id
),
top as (
    select * from (
        select *, row_number() over (order by units desc, product_id asc nulls last) as rank from week_sums
    ) where rank <= 5000
),
life as (
    select product_id, sum(units) as lifetime_units, sum(coalesce(revenue, 0)) as lifetime_revenue
    from rows_all group by product_id
),
header_ids as (
    select product_id, min(article_id) as article_id from articles
    where country_id = 1054 and app_id = 12 and is_product_header = 1 group by product_id
),
headers as (
    select a.* from header_ids h join articles a
      on a.country_id = 1054 and a.app_id = 12 and a.article_id = h.article_id
)
select cast(t.rank as integer) as rank, t.product_id, h.title, h.artist, h.ean, h.isrc, h.genre,
       case when length(trim(h.genre_code)) = 5 then substr(trim(h.genre_code), 3, 3) else '0' end as genre_code,
       h.format, h.format_code, h.label, h.distributor, h.archive_no,
       case when h.release_date_raw is null or h.release_date_raw = '' then 'unknown'
            else substr(h.release_date_raw, 7, 2) || '.' || substr(h.release_date_raw, 5, 2) || '.'
                 || substr(h.release_date_raw, 1, 4) end as release_date,
       cast(t.units as decimal(18,4)) as units,
       cast(l.lifetime_units as decimal(18,4)) as lifetime_units,
       cast(l.lifetime_revenue as decimal(18,4)) as lifetime_revenue
from top t join headers h on h.product_id = t.product_id
left join life l on l.product_id = t.product_id
