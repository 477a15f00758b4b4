SELECT DISTINCT session_id, seq, nullif(trim(name_raw, E' \t\r\n'), '') AS holder_name,
    CASE WHEN holder_name IS NULL THEN 'BLANK_NAME' END AS reason
FROM commands WHERE op = 'register'
