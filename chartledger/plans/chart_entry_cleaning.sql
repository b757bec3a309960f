-- Chart entries with numeric position, both title keys, type label and label fallback.
select edition_id, position as raw_position, try_cast(trim(position) as integer) as position, code,
       replace(code, 'A', '') as sales_key,
       case when chart_id = 101 then substr(code, 1, length(code) - 1) else code end as catalog_key,
       case chart_id when 101 then 'SG' when 102 then 'LP' when 103 then 'CP' when 104 then 'MV'
            else cast(chart_id as varchar) end as chart_type,
       coalesce(nullif(label, ''), alt_label) as label
from chart_entries
