-- The text $1 as the integer type $2.
CASE WHEN regexp_full_match({{parts/trimmed: $1}}, '[+-]?(\d+|\d*\.\d*)') THEN
    try_cast(regexp_replace({{parts/trimmed: $1}}, '^\+?(-?)(\d*).*', '\10\2') AS $2)
END
