SELECT
    tick_id,
    {{parts/time_text: ticked_at}} AS utc_text,
    {{parts/time_text: timezone('Asia/Tokyo', timezone('UTC', ticked_at))}} AS tokyo_text,
    {{parts/time_text: timezone('America/New_York', timezone('UTC', ticked_at))}} AS new_york_text
FROM clock_ticks
