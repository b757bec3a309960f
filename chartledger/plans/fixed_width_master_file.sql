-- The weekly German ranking as master records of 268 characters or more.
with r as (
{ranking}
),
t as (
    select * replace (coalesce(nullif(isrc, ''), '9999999999999') as isrc),
           regexp_replace(regexp_replace(coalesce(archive_no, ''), '[^\x{{00}}-\x{{FF}}]', '?', 'g'), '[\t\r\n]', ' ', 'g') as archive_t,
           regexp_replace(regexp_replace(coalesce(artist, ''), '[^\x{{00}}-\x{{FF}}]', '?', 'g'), '[\t\r\n]', ' ', 'g') as artist_t,
           regexp_replace(regexp_replace(coalesce(title, ''), '[^\x{{00}}-\x{{FF}}]', '?', 'g'), '[\t\r\n]', ' ', 'g') as title_t,
           regexp_replace(regexp_replace(coalesce(format, ''), '[^\x{{00}}-\x{{FF}}]', '?', 'g'), '[\t\r\n]', ' ', 'g') as format_t,
           regexp_replace(regexp_replace(coalesce(label, ''), '[^\x{{00}}-\x{{FF}}]', '?', 'g'), '[\t\r\n]', ' ', 'g') as label_t
    from r
)
select line_no,
       substr('000000_____________', 1, 19 - length(coalesce(isrc, ''))) || coalesce(isrc, '')
       || 'EAN            '
       || 'EIN'
       || case when firm_code is null or firm_code = 0 then '0000' else lpad(cast(firm_code as varchar), 4, '0') end
       || repeat(' ', 9)
       || rpad(coalesce(isrc, ''), 13, ' ')
       || lpad(substr(artist_t, 1, 30), 30, ' ')
       || lpad(substr(title_t, 1, 30), 30, ' ')
       || repeat(' ', 12)
       || rpad(substr(coalesce(format_id, ''), 16), 5, ' ')
       || lpad(substr(format_t, 1, 30), 30, ' ')
       || repeat(' ', 60)
       || lpad(substr(label_t, 1, 10), 10, ' ')
       || repeat(' ', 23)
       || repeat(' ', 5 - length(archive_t)) || archive_t as line
from t
