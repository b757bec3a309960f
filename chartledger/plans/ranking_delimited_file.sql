-- The weekly German ranking as each recipient's semicolon lines: revenue
-- shown when the recipient owns the firm code or the week is on or after the
-- cutover; text mapped to Latin-1.
with r as (
{ranking}
),
recipients as (select distinct recipient from ownership),
owned as (select distinct recipient, trim(code) as code from ownership where key_kind = 'firm'),
wk as (select max(period_key) as w from r),
bounds as (
    select coalesce(min(c.start_date), cast(date_trunc('week', make_date(w // 100, 1, 4)) + to_days(cast(((w % 100) - 1) * 7 - 3 as integer)) as date)) as s,
           coalesce(max(c.end_date), cast(date_trunc('week', make_date(w // 100, 1, 4)) + to_days(cast(((w % 100) - 1) * 7 + 3 as integer)) as date)) as e
    from wk left join chart_weeks c on c.period_key = wk.w and c.country_id = 1054 and c.app_id = 12
    group by w
),
shown as (
    select p.recipient, r.*, o.code is not null as owned
    from r cross join recipients p
    left join owned o on o.recipient = p.recipient and o.code = cast(r.firm_code as varchar)
)
select x.recipient, x.line_no,
       cast(x.period_key as varchar) || ';' || strftime(b.s, '%Y%m%d') || ';' || strftime(b.e, '%Y%m%d') || ';'
       || regexp_replace(coalesce(nullif(x.isrc, ''), '9999999999999'), '[^\x{{00}}-\x{{FF}}]', '?', 'g') || ';'
       || '"' || coalesce(regexp_replace(x.artist, '[^\x{{00}}-\x{{FF}}]', '?', 'g'), '') || '";'
       || '"' || coalesce(regexp_replace(x.title, '[^\x{{00}}-\x{{FF}}]', '?', 'g'), '') || '";'
       || ';;'
       || cast(cast(round(x.units, 0) as decimal(38,0)) as varchar) || ';'
       || ';'
       || coalesce(regexp_replace(x.label, '[^\x{{00}}-\x{{FF}}]', '?', 'g'), '') || ';'
       || replace(cast(cast(round(case when x.owned or x.period_key >= {cutover} then x.revenue else 0 end, 2)
                             as decimal(38,2)) as varchar), '.', ',')
       || ';' as line
from shown x, bounds b
