-- E-mail as loaded and as DATA_SCIENCE sees it (masked up to the last @).
WITH d AS (
    SELECT file_name, line_number,
           CASE WHEN suffix(line, chr(13)) THEN substr(line, 1, length(line) - 1) ELSE line END AS line
    FROM hr_staged_lines WHERE line_number <> 1
), s AS (
    SELECT string_split(line, ',') AS f FROM d WHERE line <> ''
), t AS (
    SELECT len(f) AS n, list_transform(f, lambda x: CASE WHEN x IN ('NULL', 'null', '') THEN NULL ELSE x END) AS v FROM s
), emp AS (
    SELECT v[1] AS first_name, v[2] AS last_name, v[3] AS email, v[4] AS gender, v[5] AS ssn, v[6] AS street,
           v[7] AS city, v[8] AS state, v[9] AS postcode, v[10] AS age,
           CASE WHEN regexp_full_match(v[11], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(v[11] AS DATE) END AS birthday,
           v[12] AS iban, v[13] AS card_type, v[14] AS cc, v[15] AS ccexp, v[16] AS occupation,
           CASE WHEN regexp_full_match(v[17], '[+-]?[0-9]+') THEN TRY_CAST(v[17] AS DECIMAL(38,0)) END AS salary,
           v[18] AS education, v[19] AS credit_score_provider,
           CASE WHEN regexp_full_match(v[20], '[+-]?[0-9]+') THEN TRY_CAST(v[20] AS DECIMAL(38,0)) END AS credit_score,
           v[21] AS company, v[11] AS birthday_text, v[17] AS salary_text, v[20] AS credit_score_text, n
    FROM t
), loaded AS (
    SELECT * EXCLUDE (birthday_text, salary_text, credit_score_text, n) FROM emp
    WHERE n = 21 AND (birthday_text IS NULL OR birthday IS NOT NULL)
      AND (salary_text IS NULL OR salary IS NOT NULL)
      AND (credit_score_text IS NULL OR credit_score IS NOT NULL)
)
SELECT email, regexp_replace(email, '^.+@', '*****@', 's') AS masked_email FROM loaded
