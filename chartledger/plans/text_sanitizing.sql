-- Titles and artists in Latin-1 (others as '?') and safe for ';' fields.
with l as (
    select country_id, app_id, article_id,
           regexp_replace(title, '[^\x{00}-\x{FF}]', '?', 'g') as title_latin1,
           regexp_replace(artist, '[^\x{00}-\x{FF}]', '?', 'g') as artist_latin1
    from articles
)
select *,
       replace(regexp_replace(replace(title_latin1, ';', ' /'), '[\t\r\n]', ' ', 'g'), '"', '""') as title_field,
       replace(regexp_replace(replace(artist_latin1, ';', ' /'), '[\t\r\n]', ' ', 'g'), '"', '""') as artist_field
from l
