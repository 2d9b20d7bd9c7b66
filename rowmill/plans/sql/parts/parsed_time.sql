[
    if(year(moment) > 0 AND {{parts/time_text: moment}} = $1, moment, NULL)
    FOR moment IN [try_cast(replace($1, '/', '-') AS TIMESTAMP)]
][1]
