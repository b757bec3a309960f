-- Newest loaded month per market and feed, accepted when it is the month
-- before the day of the newest load.
with r as (select cast(max(loaded_at) as date) as d from loads),
expected as (
    select case when month(d) = 1 then (year(d) - 1) * 100 + 12 else year(d) * 100 + month(d) - 1 end as m from r
)
select country_id, app_id, feed, max(period_key) as latest,
       max(period_key) = (select m from expected) as accepted
from loads where grain = 'M'
group by country_id, app_id, feed
