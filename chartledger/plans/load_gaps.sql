-- Days of the loaded day span without a day load, per market and feed.
with keys as (
    select try_strptime(cast(period_key as varchar), '%Y%m%d')::date as d
    from loads where grain = 'T'
),
bounds as (select min(d) as lo, max(d) as hi from keys where d is not null),
days as (
    select cast(strftime(cast(unnest(generate_series(lo, hi, interval 1 day)) as date), '%Y%m%d') as integer)
           as period_key from bounds
),
pairs as (select distinct country_id, feed from loads where grain = 'T')
select p.country_id, p.feed, d.period_key
from pairs p, days d
where not exists (
    select 1 from loads l
    where l.grain = 'T' and l.app_id = 12 and l.country_id = p.country_id and l.feed = p.feed
      and l.period_key = d.period_key
)
