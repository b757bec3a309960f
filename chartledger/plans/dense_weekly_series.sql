-- Newest {n} chart weeks up to the newest week with facts; every product sold
-- in them gets all {n} weeks, zero where it sold nothing.
with weeks as (
    select distinct period_key from chart_weeks
    where country_id = 1054 and app_id = 12 and period_key <= (select max(period_key) from week_facts)
    order by period_key desc limit {n}
),
facts as (select distinct * from week_facts where app_id = 12 and period_key in (select period_key from weeks)),
sums as (
    select f.country_id, a.product_id, f.period_key, sum(f.units) as units, sum(coalesce(f.revenue, 0)) as revenue
    from facts f
    join articles a on a.country_id = f.country_id and a.app_id = f.app_id and a.article_id = f.article_id
    group by all
),
products as (select distinct country_id, product_id from sums)
select p.country_id, p.product_id, w.period_key,
       cast(coalesce(s.units, 0) as decimal(18,4)) as units, cast(coalesce(s.revenue, 0) as decimal(18,4)) as revenue
from products p cross join weeks w
left join sums s on s.country_id = p.country_id and s.product_id is not distinct from p.product_id
                and s.period_key = w.period_key
