-- The monthly streaming ranking as three tab files with header lines.
with c as (
{ranking}
),
spans(span) as (values ('month'), ('ytd'), ('fytd'))
select span, 0 as line_no, '{header}' as line from spans
union all
select span, rank as line_no,
       concat_ws(chr(9), span_label,
           coalesce(regexp_replace(ean, '[\t\r\n]', ' ', 'g'), ''),
           coalesce(regexp_replace(artist, '[\t\r\n]', ' ', 'g'), ''),
           coalesce(regexp_replace(title, '[\t\r\n]', ' ', 'g'), ''),
           coalesce(regexp_replace(distributor, '[\t\r\n]', ' ', 'g'), ''),
           coalesce(cast(firm_code as varchar), ''),
           coalesce(regexp_replace(label, '[\t\r\n]', ' ', 'g'), ''),
           coalesce(regexp_replace(distributor_short, '[\t\r\n]', ' ', 'g'), ''),
           coalesce(regexp_replace(genre, '[\t\r\n]', ' ', 'g'), ''),
           coalesce(release_date, ''),
           cast(cast(round(units_total, 0) as decimal(38,0)) as varchar),
           cast(cast(round(units_premium, 0) as decimal(38,0)) as varchar),
           cast(cast(round(units_free, 0) as decimal(38,0)) as varchar)) as line
from c
