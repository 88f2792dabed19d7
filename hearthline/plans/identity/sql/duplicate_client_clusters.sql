-- Each shelter client's person: the case numbers connected by a shared name and birth date.
WITH RECURSIVE identities AS (
    SELECT DISTINCT case_number, replace(lower(client_name), ' ', '') AS name, dob
    FROM shelter_extract
    WHERE case_number IS NOT NULL AND name <> '' AND dob <> DATE '1900-01-01'
), links AS (
    SELECT DISTINCT one.case_number AS source, other.case_number AS target
    FROM identities AS one JOIN identities AS other USING (name, dob)
), reach AS (
    SELECT case_number, case_number AS reached FROM shelter_extract WHERE case_number IS NOT NULL
    UNION
    SELECT case_number, target FROM reach JOIN links ON source = reached
), members AS (
    SELECT case_number, min(reached) AS person_id FROM reach GROUP BY case_number
), totals AS (
    SELECT person_id, count(DISTINCT case_number) AS case_numbers, min(start_date) AS person_first_date
    FROM members JOIN shelter_extract USING (case_number)
    GROUP BY person_id
)
SELECT * FROM members JOIN totals USING (person_id)
