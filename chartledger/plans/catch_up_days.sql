-- Without a stored mark only the newest of the newest {k} loaded days is owed.
with days as (
    select distinct period_key from loads
    where grain = 'T' and country_id = {country} and app_id = 12 and feed = '{feed}'
    order by period_key desc limit {k}
),
owed as (select max(period_key) as period_key from days)
select cast(row_number() over (order by period_key) as integer) as seq, period_key from owed
