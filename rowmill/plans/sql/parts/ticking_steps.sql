SELECT * FROM step_defs WHERE step_mode = 'continuous' AND delay_ms > 0
