-- The latest released charts as Latin-1 tab lines, one file per chart type.
with c as (
{charts}
)
select chart_type, row_number() over (partition by chart_type order by position, code nulls last, title nulls last, artist nulls last) as line_no,
       concat_ws(chr(9),
           coalesce(regexp_replace(code, '[\t\r\n]', ' ', 'g'), ''),
           coalesce(regexp_replace(regexp_replace(coalesce(nullif(title, ''), 'N/A'), '[\t\r\n]', ' ', 'g'), '[^\x{{00}}-\x{{FF}}]', '?', 'g'), ''),
           coalesce(regexp_replace(regexp_replace(coalesce(nullif(artist, ''), 'N/A'), '[\t\r\n]', ' ', 'g'), '[^\x{{00}}-\x{{FF}}]', '?', 'g'), ''),
           coalesce(regexp_replace(ean, '[\t\r\n]', ' ', 'g'), ''),
           cast(position as varchar),
           coalesce(regexp_replace(regexp_replace(distributor, '[\t\r\n]', ' ', 'g'), '[^\x{{00}}-\x{{FF}}]', '?', 'g'), ''),
           coalesce(regexp_replace(regexp_replace(label, '[\t\r\n]', ' ', 'g'), '[^\x{{00}}-\x{{FF}}]', '?', 'g'), ''),
           coalesce(regexp_replace(regexp_replace(format, '[\t\r\n]', ' ', 'g'), '[^\x{{00}}-\x{{FF}}]', '?', 'g'), ''),
           coalesce(regexp_replace(regexp_replace(genre, '[\t\r\n]', ' ', 'g'), '[^\x{{00}}-\x{{FF}}]', '?', 'g'), ''),
           coalesce(regexp_replace(release_date, '[\t\r\n]', ' ', 'g'), '')) as line
from c
