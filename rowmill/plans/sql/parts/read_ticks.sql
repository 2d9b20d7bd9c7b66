SELECT DISTINCT * FROM clock_ticks WHERE ticked_at IS NOT NULL
