SELECT
    file_name,
    CASE
        WHEN COLUMNS(* EXCLUDE (file_name, is_wide)) NOT IN (
            '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
            '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'
        ) THEN COLUMNS(* EXCLUDE (file_name, is_wide))
    END
FROM ({{export_records}})
WHERE NOT is_wide
