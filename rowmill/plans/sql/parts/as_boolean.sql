CASE
    WHEN lower({{parts/trimmed: $1}}) IN ('t', 'true', 'y', 'yes', '1') THEN true
    WHEN lower({{parts/trimmed: $1}}) IN ('f', 'false', 'n', 'no', '0') THEN false
END
