-- Each shelter stay with the stay at the beginning of its chain of transfers.
WITH RECURSIVE stays AS (
    SELECT DISTINCT case_number, program_name, start_date, end_date
    FROM shelter_extract
    WHERE case_number IS NOT NULL AND program_name IS NOT NULL AND start_date IS NOT NULL
), numbered AS (
    SELECT *, row_number() OVER (ORDER BY case_number, program_name, start_date, end_date) AS id FROM stays
), links AS (
    SELECT this.id, earlier.id AS predecessor
    FROM numbered AS this
    JOIN numbered AS earlier
        ON earlier.case_number = this.case_number AND earlier.program_name <> this.program_name
        AND earlier.start_date < this.start_date AND earlier.end_date >= earlier.start_date
        AND earlier.end_date BETWEEN this.start_date - 1 AND this.start_date
    QUALIFY 1 = row_number() OVER (
        PARTITION BY this.id ORDER BY earlier.end_date DESC, earlier.start_date DESC, earlier.program_name
    )
), chains AS (
    SELECT id, program_name AS origin_program, start_date AS origin_start_date, 0 AS transfers
    FROM numbered ANTI JOIN links USING (id)
    UNION ALL
    SELECT links.id, origin_program, origin_start_date, transfers + 1
    FROM chains JOIN links ON links.predecessor = chains.id
)
SELECT * EXCLUDE (id) FROM numbered JOIN chains USING (id)
