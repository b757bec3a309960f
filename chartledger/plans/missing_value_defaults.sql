-- Defaults for missing (null or empty) catalogue text.
select country_id, app_id, article_id,
       coalesce(nullif(isrc, ''), '9999999999999') as isrc_13,
       coalesce(nullif(isrc, ''), '999999999999') as isrc_12,
       coalesce(nullif(artist, ''), '          ') as artist_blank,
       coalesce(nullif(title, ''), '          ') as title_blank,
       coalesce(nullif(artist, ''), 'N/A') as artist_na,
       coalesce(nullif(title, ''), 'N/A') as title_na,
       coalesce(nullif(distributor_short, ''), '???') as distributor_short
from articles
