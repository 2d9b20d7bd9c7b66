[
    CASE
        WHEN starts_with(t, '0000') THEN NULL
        WHEN regexp_full_match(t, '\d{4}') THEN try_cast(t || '-1-1' AS DATE)
        WHEN regexp_full_match(t, '\d{4}-\d\d?') THEN try_cast(t || '-1' AS DATE)
        ELSE try_cast(regexp_extract(t, '^(\d{4}-\d\d?-\d\d?)($|[ T])', 1) AS DATE)
    END
    FOR t IN [{{parts/trimmed: $1}}]
][1]
