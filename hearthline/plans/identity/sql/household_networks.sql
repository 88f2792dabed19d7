-- Each shelter client's network of shared households.
WITH RECURSIVE memberships AS (
    SELECT DISTINCT case_number, family_id FROM shelter_extract WHERE case_number IS NOT NULL
), links AS (
    SELECT DISTINCT one.case_number AS source, other.case_number AS target
    FROM memberships AS one JOIN memberships AS other USING (family_id)
), reach AS (
    SELECT case_number, case_number AS reached FROM shelter_extract WHERE case_number IS NOT NULL
    UNION
    SELECT case_number, target FROM reach JOIN links ON source = reached
), members AS (
    SELECT case_number, min(reached) AS network_id FROM reach GROUP BY case_number
), totals AS (
    SELECT network_id, count(DISTINCT case_number) AS network_clients, count(DISTINCT family_id) AS network_families
    FROM members JOIN memberships USING (case_number)
    GROUP BY network_id
)
SELECT * FROM members JOIN totals USING (network_id)
