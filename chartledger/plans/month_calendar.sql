-- Months of the loaded month span with their bounds, January of the year and
-- the April that opens the fiscal year.
with bounds as (
    select min(period_key) as lo, max(period_key) as hi from loads
    where grain = 'M' and period_key between 100001 and 999912 and period_key % 100 between 1 and 12
),
idx as (
    select unnest(generate_series((lo // 100) * 12 + lo % 100 - 1, (hi // 100) * 12 + hi % 100 - 1)) as i
    from bounds
),
months as (select cast((i // 12) * 100 + i % 12 + 1 as integer) as period_key from idx)
select period_key,
       make_date(period_key // 100, period_key % 100, 1) as first_day,
       last_day(make_date(period_key // 100, period_key % 100, 1)) as last_day,
       cast((period_key // 100) * 100 + 1 as integer) as year_start,
       cast(case when period_key % 100 >= 4 then (period_key // 100) * 100 + 4
                 else (period_key // 100 - 1) * 100 + 4 end as integer) as fiscal_start
from months
