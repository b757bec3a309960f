-- Streaming singles ranking of one month for three spans: the month, the
-- year to date and the fiscal year (from April) to date.
with m as (select {month} as m),
spans as (
    select 'month' as span, m as first, m as last from m
    union all select 'ytd', (m // 100) * 100 + 1, m from m
    union all select 'fytd', case when m % 100 >= 4 then (m // 100) * 100 + 4 else (m // 100 - 1) * 100 + 4 end, m
    from m
),
arts as (
    select * from articles
    where country_id = 1054 and app_id = 12 and feed = 'D' and run = 'DWN' and source is distinct from 'MA'
      and is_non_music = 0 and main_format = 'S' and media in ('A', 'V') and genre_group in (10100, 10200)
      and genre_code not in ('10112', '10124')
      and article_id not in (select article_id from blocked_articles)
),
facts as (
    select distinct * from month_facts where country_id = 1054 and app_id = 12 and channel_id in (646, 647)
),
matched as (
    select f.period_key, a.product_id, f.channel_id, f.units
    from facts f
    join arts a on a.country_id = f.country_id and a.app_id = f.app_id and a.article_id = f.article_id
    join retailers r on r.country_id = f.country_id and r.app_id = f.app_id and r.retailer_id = f.retailer_id
),
sums as (
    select s.span, s.first, s.last, x.product_id,
           coalesce(sum(x.units) filter (where x.channel_id = 646), 0) as units_premium,
           coalesce(sum(x.units) filter (where x.channel_id = 647), 0) as units_free
    from matched x join spans s on x.period_key between s.first and s.last
    group by all
),
ranked as (
    select *, units_premium + units_free as units_total,
           row_number() over (partition by span order by units_premium + units_free desc, product_id) as rank
    from sums
),
hdr_ids as (
    select product_id, min(article_id) as article_id from articles
    where country_id = 1054 and app_id = 12 and is_product_header = 1 group by product_id
),
hdr as (
    select h.product_id, a.ean, a.artist, a.title, a.distributor, a.firm_code, a.label, a.distributor_short,
           a.genre, a.release_date_raw
    from hdr_ids h join articles a on a.country_id = 1054 and a.app_id = 12 and a.article_id = h.article_id
)
select t.span, cast(t.first as varchar) || '-' || cast(t.last as varchar) as span_label,
       cast(t.rank as integer) as rank, t.product_id, h.ean, h.artist, h.title, h.distributor, h.firm_code,
       h.label, h.distributor_short, h.genre,
       strftime(case when h.release_date_raw in ('00000000', '0', '1') then date '1980-01-01'
                     when regexp_full_match(h.release_date_raw, '[0-9]{{8}}')
                       then try_strptime(h.release_date_raw, '%Y%m%d')::date end, '%d.%m.%Y') as release_date,
       cast(t.units_total as decimal(18,4)) as units_total,
       cast(t.units_premium as decimal(18,4)) as units_premium,
       cast(t.units_free as decimal(18,4)) as units_free
from ranked t join hdr h on h.product_id = t.product_id
where t.rank <= 50000
