-- Label and file-name token of each (grain, period) in the load log.
select distinct grain, period_key,
       case grain
         when 'W' then cast(period_key % 100 as varchar) || '.' || cast(period_key // 100 as varchar)
         when 'M' then cast(period_key % 100 as varchar) || '.' || cast(period_key // 100 as varchar)
         when 'T' then strftime(try_strptime(cast(period_key as varchar), '%Y%m%d'), '%-d.%m.%Y')
       end as label,
       case grain
         when 'W' then lpad(cast((period_key // 100) % 100 as varchar), 2, '0') || 'KW'
                       || lpad(cast(period_key % 100 as varchar), 2, '0')
         when 'M' then lpad(cast((period_key // 100) % 100 as varchar), 2, '0') || 'M'
                       || lpad(cast(period_key % 100 as varchar), 2, '0')
         when 'T' then substr(cast(period_key as varchar), 3, 6)
       end as file_token
from loads
