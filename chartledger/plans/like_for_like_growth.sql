with sold as (
    select distinct f.*
    from week_facts f
    join articles a on a.country_id = f.country_id and a.app_id = f.app_id and a.article_id = f.article_id
    join retailers r on r.country_id = f.country_id and r.app_id = f.app_id and r.retailer_id = f.retailer_id
    where f.app_id = 12 and f.channel_id in (641, 645, 646, 647) and a.source is distinct from 'MA' and a.is_non_music = 0
      and (f.country_id <> 1054 or r.panel_group not in (243, 361, 2))
), weeks as (
    select period_key, country_id, channel_id, retailer_id, sum(coalesce(units, 0)) as units, sum(coalesce(revenue, 0)) as revenue
    from sold group by all
), plain as (
    select period_key, country_id, channel_id, sum(units) as units from weeks group by all
), common as (
    select w.period_key, w.country_id, w.channel_id, count(*) as retailers, sum(w.units) as units, sum(l.units) as last_units,
           sum(w.revenue) as revenue, sum(l.revenue) as last_revenue
    from weeks w join weeks l on l.period_key = w.period_key - 100 and l.country_id = w.country_id and l.channel_id = w.channel_id
                             and l.retailer_id = w.retailer_id
    group by all
)
select c.*, p.units as all_units, q.units as all_last_units,
       case when c.last_units > 0 then c.units::double / c.last_units::double - 1 end as units_growth,
       case when c.last_revenue > 0 then c.revenue::double / c.last_revenue::double - 1 end as revenue_growth,
       case when q.units > 0 then p.units::double / q.units::double - 1 end as all_units_growth
from common c
join plain p on p.period_key = c.period_key and p.country_id = c.country_id and p.channel_id = c.channel_id
join plain q on q.period_key = c.period_key - 100 and q.country_id = c.country_id and q.channel_id = c.channel_id
