-- Each shelter stay with the chronic review in force at its start.
WITH stays AS (
    SELECT DISTINCT case_number, program_name, start_date, end_date
    FROM shelter_extract
    WHERE case_number IS NOT NULL AND program_name IS NOT NULL AND start_date IS NOT NULL
), findings AS (
    SELECT case_number, reviewed_on, bool_or(chronic_code = 'CH') AS chronic_at_entry
    FROM chronic_extract
    WHERE reviewed_on IS NOT NULL AND chronic_code IN ('CH', 'Not CH')
    GROUP BY case_number, reviewed_on
)
SELECT stays.*, reviewed_on, chronic_at_entry,
    EXISTS (FROM chronic_extract AS review WHERE review.case_number = stays.case_number AND chronic_code = 'CH')
        AS ever_chronic
FROM stays
ASOF LEFT JOIN findings ON findings.case_number = stays.case_number AND stays.start_date >= findings.reviewed_on
