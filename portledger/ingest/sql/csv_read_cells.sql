with lines as (
    select target_table, file_name, line_no,
           line_no = min(line_no) over (partition by target_table, file_name) as is_header,
           if(is_header and line_text[1] = chr(65279), line_text[2:], line_text) || ',' as text
    from csv_lines
), split as (
    select *, [nullif(if(cell[1] = '"', replace(cell[2:-2], '""', '"'), cell), '')
               for cell in regexp_extract_all(text, '("(?:[^"]|"")*"|[^",]*),', 1)] as cells
    from lines
    where regexp_full_match(text, '(("([^"]|"")*"|[^",]*),)+')
)
select target_table, file_name, record.line_no,
       generate_subscripts(header.cells, 1)::int as cell_position,
       unnest(header.cells) as column_name,
       unnest(record.cells) as cell_text
from split as header join split as record using (target_table, file_name)
where header.is_header and not record.is_header and record.text <> ',' and len(record.cells) <= len(header.cells)
