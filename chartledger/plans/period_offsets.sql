-- Loaded periods of one market and feed, numbered per grain, with neighbours
-- and the period {n} places back (clamped to the first).
with p as (
    select distinct grain, period_key from loads
    where country_id = {country} and app_id = 12 and feed = '{feed}'
)
select grain, period_key,
       cast(row_number() over w as integer) as pos,
       min(period_key) over (partition by grain) as first_key,
       max(period_key) over (partition by grain) as last_key,
       lag(period_key) over w as prev_key,
       lead(period_key) over w as next_key,
       coalesce(lag(period_key, {n}) over w, min(period_key) over (partition by grain)) as back_n
from p
window w as (partition by grain order by period_key)
