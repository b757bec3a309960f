with sold as (
    select distinct f.*, a.product_id
    from week_facts f
    join articles a on a.country_id = f.country_id and a.app_id = f.app_id and a.article_id = f.article_id
    join retailers r on r.country_id = f.country_id and r.app_id = f.app_id and r.retailer_id = f.retailer_id
    where f.app_id = 12 and f.channel_id in (641, 645) and a.product_id is not null
      and a.source is distinct from 'MA' and a.is_non_music = 0
      and (f.country_id <> 1054 or r.panel_group not in (243, 361, 2))
), calendar as (
    select country_id, period_key, row_number() over (partition by country_id order by period_key) as no
    from (select distinct country_id, period_key from chart_weeks where app_id = 12)
), weekly as (
    select c.country_id, c.no, s.product_id, sum(coalesce(s.units, 0)) as units, sum(coalesce(s.revenue, 0)) as revenue
    from sold s join calendar c on c.country_id = s.country_id and c.period_key = s.period_key
    group by all
), spans as (
    select country_id, period_key, no, weeks
    from calendar cross join (select unnest([4, 13, 26, 52]) as weeks)
    where no >= weeks and exists (select 1 from weekly w where w.country_id = calendar.country_id and w.no = calendar.no)
), totals as (
    select s.country_id, s.period_key, s.weeks, w.product_id, sum(w.units) as units, sum(w.revenue) as revenue
    from spans s join weekly w on w.country_id = s.country_id and w.no between s.no - s.weeks + 1 and s.no
    group by all
)
select country_id, period_key, weeks,
       row_number() over (partition by country_id, period_key, weeks order by units desc, product_id) as rank,
       product_id, cast(units as decimal(18,4)) as units, cast(revenue as decimal(18,4)) as revenue
from totals
qualify rank <= 100
