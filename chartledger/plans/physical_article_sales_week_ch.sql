-- Swiss physical sales per article and recipient; revenue only for the owner
-- of the display code.
with facts as (
    select distinct * from week_facts
    where period_key = {week} and country_id = 1041 and app_id = 12 and channel_id = 641 and sales_feed = 'I'
),
sums as (
    select f.period_key, a.article_id,
           sum(f.units) as units, sum(coalesce(f.revenue, 0)) as revenue,
           min(a.ean) as ean, min(a.artist) as artist, min(a.title) as title,
           min(a.main_product_id) as main_product_id, min(a.format_code) as format_code,
           min(a.format) as format, min(a.genre_code) as genre_code, min(a.genre) as genre,
           min(a.display_code) as display_code, min(a.distributor) as distributor, min(a.label) as label
    from facts f
    join articles a on a.country_id = f.country_id and a.app_id = f.app_id and a.article_id = f.article_id
    where a.feed = 'I' and a.run = 'INT' and coalesce(a.source, '') <> 'MA'
    group by f.period_key, a.article_id
),
people as (select distinct recipient from ownership),
owned as (select distinct recipient, trim(code) as code from ownership where key_kind = 'display')
select p.recipient, s.period_key, w.start_date, w.end_date, s.article_id, s.ean, s.artist, s.title,
       s.main_product_id,
       case when length(trim(s.format_code)) between 1 and 3 then lpad(trim(s.format_code), 4, '0')
            else trim(s.format_code) end as format_code,
       s.format,
       case when length(trim(s.genre_code)) = 5 then substr(trim(s.genre_code), 3, 3)
            else trim(s.genre_code) end as genre_code,
       s.genre, cast(s.units as decimal(18,4)) as units, s.display_code, s.distributor, s.label,
       cast(case when o.code is not null then s.revenue else 0 end as decimal(18,4)) as revenue
from sums s
cross join people p
left join owned o on o.recipient = p.recipient and o.code = s.display_code
left join chart_weeks w on w.period_key = s.period_key and w.country_id = 1041 and w.app_id = 12
