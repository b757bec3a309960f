-- Newest period per market, grain and feed; load rows and last load time of it.
with newest as (
    select country_id, app_id, grain, feed, max(period_key) as latest
    from loads group by all
)
select n.country_id, n.app_id, n.grain, n.feed, n.latest,
       count(*) as n_loads, max(l.loaded_at) as last_loaded_at
from newest n
join loads l on l.country_id = n.country_id and l.app_id = n.app_id and l.grain = n.grain
            and l.feed = n.feed and l.period_key = n.latest
group by all
