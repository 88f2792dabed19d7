-- The shelter stays that share an active day with other stays of the client.
WITH stays AS (
    SELECT DISTINCT case_number, program_name, start_date, end_date
    FROM shelter_extract
    WHERE case_number IS NOT NULL AND program_name IS NOT NULL AND start_date IS NOT NULL
), spans AS (
    SELECT *, CASE WHEN end_date >= start_date THEN end_date ELSE DATE 'infinity' END AS closes FROM stays
)
SELECT this.case_number, this.program_name, this.start_date, this.end_date,
    count(*) AS overlapping_stays,
    count(*) FILTER (other.program_name = this.program_name) AS same_program_stays
FROM spans AS this
JOIN spans AS other ON other.case_number = this.case_number AND other IS DISTINCT FROM this
WHERE greatest(this.start_date, other.start_date) < least(this.closes, other.closes)
GROUP BY this.case_number, this.program_name, this.start_date, this.end_date
