-- Every shelter row with its programs, reasons and codes moved to their one nearest entry.
WITH vocabulary(field, entry, max_edits) AS (
    SELECT 'program_name', program_name, 2 FROM program_types
    UNION ALL SELECT 'dismissal_reason', dismissal_reason, 2 FROM exit_reasons
    UNION ALL SELECT 'veteran_status', unnest(['Yes', 'No']), 0
    UNION ALL SELECT 'chronic_code', unnest(['CH', 'Not CH']), 0
    UNION ALL SELECT 'relationship', unnest(['Self/Head of Household', 'Child']), 0
), strays AS (
    SELECT field, stray
    FROM shelter_extract
    UNPIVOT (stray FOR field IN (program_name, dismissal_reason, veteran_status, chronic_code, relationship))
    EXCEPT SELECT field, entry FROM vocabulary
), plain AS (
    SELECT *,
        replace(lower(nfc_normalize(stray)), ' ', '') AS typed,
        replace(lower(nfc_normalize(entry)), ' ', '') AS meant
    FROM strays JOIN vocabulary USING (field)
), scored AS (
    -- The built-in distance counts bytes, so each code point becomes one byte: its first place in the entry.
    SELECT *, levenshtein(
        if(typed = '', '', array_to_string([chr(1 + instr(meant, letter)::INT) FOR letter IN split(typed, '')], '')),
        if(meant = '', '', array_to_string([chr(1 + instr(meant, letter)::INT) FOR letter IN split(meant, '')], ''))
    ) AS edits
    FROM plain
), fixes AS (
    SELECT field, stray, entry
    FROM scored
    WHERE edits <= max_edits
    QUALIFY count(*) OVER (PARTITION BY field, stray ORDER BY edits) = 1
)
SELECT case_number, start_date, end_date,
    coalesce(program.entry, program_name) AS program_name,
    coalesce(reason.entry, dismissal_reason) AS dismissal_reason,
    coalesce(veteran.entry, veteran_status) AS veteran_status,
    coalesce(chronic.entry, chronic_code) AS chronic_code,
    coalesce(kin.entry, relationship) AS relationship,
    nullif(concat_ws(',', chronic.field, reason.field, program.field, kin.field, veteran.field), '') AS repaired_columns
FROM shelter_extract
LEFT JOIN fixes AS program ON program.field = 'program_name' AND program.stray = program_name
LEFT JOIN fixes AS reason ON reason.field = 'dismissal_reason' AND reason.stray = dismissal_reason
LEFT JOIN fixes AS veteran ON veteran.field = 'veteran_status' AND veteran.stray = veteran_status
LEFT JOIN fixes AS chronic ON chronic.field = 'chronic_code' AND chronic.stray = chronic_code
LEFT JOIN fixes AS kin ON kin.field = 'relationship' AND kin.stray = relationship
