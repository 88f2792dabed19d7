-- The format that reads most of each program date column of the loadable pool and shelter files.
WITH files AS (
    SELECT file_id, layout, [record FOR record IN regexp_extract_all(
        regexp_replace(csv_text, '^\x{FEFF}', ''),
        '(?:"(?:[^"]|"")*")?[^,\r\n]*(?:,(?:"(?:[^"]|"")*")?[^,\r\n]*)*'
    ) IF record <> ''] AS records
    FROM extract_files
    WHERE layout IN ('pool', 'shelter')
), lines AS (
    SELECT file_id, layout, line, [
        replace(if(regexp_full_match(field, '(?s)".*",'), field[2:-3], field[:-2]), '""', '"')
        FOR field IN regexp_extract_all(record || ',', '(?:"(?:[^"]|"")*"|[^,]*),')
    ] AS fields
    FROM (SELECT file_id, layout, unnest(records) AS record, generate_subscripts(records, 1) AS line FROM files)
), cells AS (
    SELECT file_id, layout, column_name, lines.fields[list_position(header.fields, heading)] AS cell
    FROM lines
    JOIN lines AS header USING (file_id, layout),
        (VALUES ('start_date', 'Program Start Date'), ('end_date', 'Program End Date')) AS dates(column_name, heading)
    WHERE header.line = 1 AND lines.line > 1 AND cell NOT IN ('', 'NA', 'N/A', 'NULL') AND list_has_all(
        header.fields,
        ['Case Number', 'Name', 'Relationship', 'Gender (HUD)', 'Veteran Status (HUD)', 'Program Name',
            'Program Start Date', 'Program End Date', 'Dismissal Reason']
        || if(layout = 'pool', ['Family Name', 'Race (HUD)', 'Ethnicity (HUD)'],
            ['Race and Ethnicity (HUD)', 'DOB', 'Age', 'CH'])
    )
), formats(turn, date_format, shape, iso) AS (
    -- A short year has the same leap days in either century.
    VALUES (1, 'iso', '(\d{4})-(\d\d)-(\d\d)', '\1-\2-\3'),
        (2, 'month_first', '(\d\d?)/(\d\d?)/(\d{4})', '\3-\1-\2'),
        (3, 'short_year', '(\d\d?)/(\d\d?)/(\d\d)', '20\3-\1-\2'),
        (4, 'day_first', '(\d\d?)/(\d\d?)/(\d{4})', '\3-\2-\1')
), readings AS (
    SELECT *, shape || '( ([01]?\d|2[0-3]):[0-5]\d(:[0-5]\d)?)?' AS timed,
        CASE WHEN regexp_full_match(cell, timed) AND cell NOT LIKE '%0000%'
            THEN TRY_CAST(regexp_replace(cell, timed, iso) AS DATE) END AS day
    FROM cells, formats
), leaders AS (
    SELECT file_id, layout, column_name, turn, date_format, count(*) AS filled, count(day) AS readable,
        list(day ORDER BY cell) AS days
    FROM readings
    GROUP BY file_id, layout, column_name, turn, date_format
    QUALIFY readable = max(readable) OVER (PARTITION BY file_id, column_name)
), compared AS (
    SELECT *, days IS DISTINCT FROM first(days) OVER (PARTITION BY file_id, column_name ORDER BY turn) AS differs
    FROM leaders
)
SELECT file_id, layout, column_name, filled, arg_min(date_format, turn) AS date_format, readable,
    string_agg(date_format, ',' ORDER BY turn) FILTER (differs) AS rival_formats
FROM compared
GROUP BY file_id, layout, column_name, filled, readable
