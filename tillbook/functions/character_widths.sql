-- Every code point with the columns that it takes on a screen.
WITH listed AS (
    -- The code points of East Asian width W or F in Unicode 15.1.
    SELECT string_split(unnest(regexp_extract_all('
        1100-115F 231A-231B 2329-232A 23E9-23EC 23F0 23F3 25FD-25FE 2614-2615 2648-2653 267F 2693 26A1 26AA-26AB
        26BD-26BE 26C4-26C5 26CE 26D4 26EA 26F2-26F3 26F5 26FA 26FD 2705 270A-270B 2728 274C 274E 2753-2755 2757
        2795-2797 27B0 27BF 2B1B-2B1C 2B50 2B55 2E80-2E99 2E9B-2EF3 2F00-2FD5 2FF0-303E 3041-3096 3099-30FF
        3105-312F 3131-318E 3190-31E3 31EF-321E 3220-3247 3250-4DBF 4E00-A48C A490-A4C6 A960-A97C AC00-D7A3
        F900-FAFF FE10-FE19 FE30-FE52 FE54-FE66 FE68-FE6B FF01-FF60 FFE0-FFE6 16FE0-16FE4 16FF0-16FF1 17000-187F7
        18800-18CD5 18D00-18D08 1AFF0-1AFF3 1AFF5-1AFFB 1AFFD-1AFFE 1B000-1B122 1B132 1B150-1B152 1B155 1B164-1B167
        1B170-1B2FB 1F004 1F0CF 1F18E 1F191-1F19A 1F200-1F202 1F210-1F23B 1F240-1F248 1F250-1F251 1F260-1F265
        1F300-1F320 1F32D-1F335 1F337-1F37C 1F37E-1F393 1F3A0-1F3CA 1F3CF-1F3D3 1F3E0-1F3F0 1F3F4 1F3F8-1F43E 1F440
        1F442-1F4FC 1F4FF-1F53D 1F54B-1F54E 1F550-1F567 1F57A 1F595-1F596 1F5A4 1F5FB-1F64F 1F680-1F6C5 1F6CC
        1F6D0-1F6D2 1F6D5-1F6D7 1F6DC-1F6DF 1F6EB-1F6EC 1F6F4-1F6FC 1F7E0-1F7EB 1F7F0 1F90C-1F93A 1F93C-1F945
        1F947-1F9FF 1FA70-1FA7C 1FA80-1FA88 1FA90-1FABD 1FABF-1FAC5 1FACE-1FADB 1FAE0-1FAE8 1FAF0-1FAF8 20000-2FFFD
        30000-3FFFD
    ', '\S+')), '-') AS ends
),
wide AS (SELECT unnest(generate_series(('0x' || ends[1])::INTEGER, ('0x' || ends[-1])::INTEGER)) FROM listed)
SELECT code_point,
    CASE WHEN code_point BETWEEN '0xD800'::INTEGER AND '0xDFFF'::INTEGER THEN NULL
        WHEN code_point BETWEEN '0x1160'::INTEGER AND '0x11FF'::INTEGER THEN 0
        WHEN regexp_matches(chr(code_point::INTEGER), '[\p{Mn}\p{Me}\p{Cf}\p{Cc}]') THEN 0
        WHEN code_point IN (FROM wide) THEN 2
        ELSE 1 END AS width
FROM generate_series(0, '0x10FFFF'::INTEGER) AS code_points(code_point)
