-- The text $1 as the floating type $2.
CASE
    WHEN regexp_full_match({{parts/trimmed: $1}}, '(?i)[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?[df]?')
        THEN coalesce(
            try_cast(rtrim({{parts/trimmed: $1}}, 'dDfF') AS $2),
            if(starts_with({{parts/trimmed: $1}}, '-'), '-inf', 'inf')::$2
        )
    WHEN regexp_full_match({{parts/trimmed: $1}}, '(?i)nan|[+-]?inf(inity)?')
        THEN try_cast({{parts/trimmed: $1}} AS $2)
END
