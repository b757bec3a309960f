-- The weekly German ranking as each recipient's 115-character sales records.
with r as (
{ranking}
),
wk as (select max(period_key) as w from r),
bounds as (
    select coalesce(min(c.start_date), cast(date_trunc('week', make_date(w // 100, 1, 4)) + to_days(cast(((w % 100) - 1) * 7 - 3 as integer)) as date)) as s,
           coalesce(max(c.end_date), cast(date_trunc('week', make_date(w // 100, 1, 4)) + to_days(cast(((w % 100) - 1) * 7 + 3 as integer)) as date)) as e
    from wk left join chart_weeks c on c.period_key = wk.w and c.country_id = 1054 and c.app_id = 12
    group by w
)
, recipients as (select distinct recipient from ownership),
owned as (select distinct recipient, trim(code) as code from ownership where key_kind = 'firm'),
shown as (
    select p.recipient, r.* replace (coalesce(nullif(isrc, ''), '9999999999999') as isrc), o.code is not null as owned
    from r cross join recipients p
    left join owned o on o.recipient = p.recipient and o.code = cast(r.firm_code as varchar)
)
select recipient, line_no,
       strftime(b.s, '%y%m%d') || '_' || strftime(b.e, '%y%m%d') || '00000001'
       || substr('000000_____________', 1, 19 - length(coalesce(isrc, ''))) || coalesce(isrc, '')
       || lpad(cast(cast(round(units, 0) as decimal(38,0)) as varchar), 15, '0')
       || lpad(cast(cast(round(case when owned or period_key >= {cutover} then revenue else 0 end, 2) as decimal(38,2))
                    as varchar), 15, '0')
       || repeat('0', 45) as line
from shown, bounds b
