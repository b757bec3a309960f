-- Loaded download days that physical data covers, or after which every day
-- up to them is a Sunday or a shop holiday.
with dl as (
    select distinct period_key from loads
    where grain = 'T' and country_id = {country} and app_id = 12 and feed = 'D'
      and try_strptime(cast(period_key as varchar), '%Y%m%d') is not null
      and period_key >= 10000101
),
p as (
    select max(period_key) as p from loads
    where grain = 'T' and country_id = {country} and app_id = 12 and feed = 'P'
),
gap as (
    select cast(unnest(generate_series(
               try_strptime(cast(p.p as varchar), '%Y%m%d')::date + 1,
               try_strptime(cast((select max(period_key) from dl) as varchar), '%Y%m%d')::date, interval 1 day)) as date) as d
    from p
),
y as (select distinct year(d) as yr from gap),
e1 as (select yr, yr % 19 as a, yr // 100 as b, yr % 100 as c from y),
e2 as (select *, b // 4 as d4, b % 4 as e, (b + 8) // 25 as f, c // 4 as i, c % 4 as k from e1),
e3 as (select *, (b - f + 1) // 3 as g from e2),
e4 as (select *, (19 * a + b - d4 - g + 15) % 30 as h from e3),
e5 as (select *, (32 + 2 * e + 2 * i - h - k) % 7 as l from e4),
e6 as (select *, (a + 11 * h + 22 * l) // 451 as m from e5),
easter as (select yr, make_date(yr, (h + l - 7 * m + 114) // 31, (h + l - 7 * m + 114) % 31 + 1) as sunday from e6),
open_days as (
    select gap.d from gap join easter on easter.yr = year(gap.d)
    where dayofweek(gap.d) <> 0
      and month(gap.d) * 100 + day(gap.d) not in (101, 501, 1003, 1225, 1226)
      and datediff('day', easter.sunday, gap.d) not in (-2, 1, 39, 50)
),
first_open as (select cast(strftime(min(d), '%Y%m%d') as integer) as o from open_days)
select dl.period_key, dl.period_key > p.p as waited
from dl, p, first_open
where dl.period_key <= p.p or first_open.o is null or dl.period_key < first_open.o
