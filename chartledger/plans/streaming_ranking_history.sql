-- The streaming ranking of every loaded stream month, three spans each.
with bounds as (
    select min(period_key) as lo, max(period_key) as hi from loads
    where grain = 'M' and country_id = 1054 and app_id = 12 and feed = 'S'
),
idx as (
    select unnest(generate_series((lo // 100) * 12 + lo % 100 - 1, (hi // 100) * 12 + hi % 100 - 1)) as i
    from bounds
),
months as (select cast((i // 12) * 100 + i % 12 + 1 as integer) as m from idx),
spans as (
    select m, 'month' as span, m as first from months
    union all select m, 'ytd', (m // 100) * 100 + 1 from months
    union all select m, 'fytd', case when m % 100 >= 4 then (m // 100) * 100 + 4 else (m // 100 - 1) * 100 + 4 end
    from months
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
    select s.m, s.span, x.product_id,
           coalesce(sum(x.units) filter (where x.channel_id = 646), 0) as units_premium,
           coalesce(sum(x.units) filter (where x.channel_id = 647), 0) as units_free
    from matched x join spans s on x.period_key between s.first and s.m
    group by all
),
ranked as (
    select *, units_premium + units_free as units_total,
           row_number() over (partition by m, span order by units_premium + units_free desc, product_id) as rank
    from sums
),
hdr as (
    select distinct product_id from articles
    where country_id = 1054 and app_id = 12 and is_product_header = 1
)
select t.m as month, t.span, cast(t.rank as integer) as rank, t.product_id,
       cast(t.units_total as decimal(18,4)) as units_total,
       cast(t.units_premium as decimal(18,4)) as units_premium,
       cast(t.units_free as decimal(18,4)) as units_free
from ranked t join hdr h on h.product_id = t.product_id
where t.rank <= 50000
