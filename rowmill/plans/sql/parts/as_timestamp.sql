[
    CASE WHEN t.date <> ''
        AND ('0' || t.h)::INT < 24 AND ('0' || t.m)::INT < 60 AND ('0' || t.s)::INT < 60
    THEN {{parts/as_date: $1}}
        + to_hours(('0' || t.h)::INT)
        + to_minutes(('0' || t.m)::INT)
        + to_seconds(('0' || t.s)::INT)
        + to_microseconds(rpad(t.fraction, 6, '0')::INT)
        - to_hours((t.sign || '0' || t.zone_h)::INT)
        - to_minutes((t.sign || '0' || t.zone_m)::INT)
    END
    FOR t IN [
        regexp_extract(
            {{parts/trimmed: $1}},
            '^([\d-]+)(?:[ T](\d\d?)(?::(\d\d?)(?::(\d\d?)(?:\.(\d+))?'
                || '(?:Z|([+-])(\d\d):(\d\d))?)?)?)?$',
            ['date', 'h', 'm', 's', 'fraction', 'sign', 'zone_h', 'zone_m']
        )
    ]
][1]
