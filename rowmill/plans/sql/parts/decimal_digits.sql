-- The text $1 rounded to $3 places and written without the point, if that takes at most $2 digits.
[
    [
        if(length(abs(units)::VARCHAR) <= $2, units, NULL)
        FOR units IN [
            if(n.sign = '-', -1, 1) * (
                try_cast('0' || rpad(n.digits, greatest(n.kept, 0), '0') AS HUGEINT)
                + (n.kept >= 0 AND substr(n.digits, n.kept + 1, 1) >= '5')::INT
            )
        ]
    ][1]
    FOR n IN [
        struct_pack(
            sign := m.sign,
            digits := ltrim(m.whole || m.fraction, '0'),
            kept := least(50, greatest(-1,
                length(ltrim(m.whole || m.fraction, '0')) - length(m.fraction)
                + coalesce(try_cast(m.exponent AS DOUBLE), 0) + $3
            ))::INT
        )
        FOR m IN [
            regexp_extract(
                {{parts/trimmed: $1}},
                '^([+-]?)(\d*)\.?(\d*)(?:[eE]([+-]?\d+))?$',
                ['sign', 'whole', 'fraction', 'exponent']
            )
        ]
        IF m.whole || m.fraction <> ''
    ]
][1]
