-- Chart weeks overlapping the loaded day span: a day's week is the ISO week
-- of the day plus three days; the week runs from the Friday before that
-- Monday to the Thursday after it.
with keys as (
    select try_strptime(cast(period_key as varchar), '%Y%m%d')::date as d
    from loads where grain = 'T'
),
bounds as (select min(d) as lo, max(d) as hi from keys where d is not null),
days as (select cast(unnest(generate_series(lo, hi, interval 1 day)) as date) as d from bounds),
keyed as (
    select cast(isoyear(d + 3) * 100 + week(d + 3) as integer) as period_key,
           cast(d + 3 - cast(isodow(d + 3) - 1 as integer) as date) as monday
    from days
)
select distinct period_key, cast(monday - 3 as date) as start_date, cast(monday + 3 as date) as end_date
from keyed
