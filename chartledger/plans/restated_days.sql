-- Load-row counts of the newest {k} loaded days; with no stored signatures
-- every one of them is new.
with rows_ as (
    select period_key from loads
    where grain = 'T' and country_id = 1054 and app_id = 12 and feed in ({feeds})
),
days as (select distinct period_key from rows_ order by period_key desc limit {k}),
counts as (
    select period_key, count(*) as load_count from rows_
    where period_key in (select period_key from days) group by period_key
)
select cast(row_number() over (order by period_key) as integer) as seq, period_key, load_count,
       cast(null as bigint) as previous_count
from counts
