-- The start of the window of $2 seconds that holds the time $1.
time_bucket(INTERVAL $2 SECONDS, $1, TIMESTAMP '1970-01-01')
