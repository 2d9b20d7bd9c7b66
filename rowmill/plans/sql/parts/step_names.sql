if(step_mode = 'continuous', [cur_time_field, prev_time_field] || column_names, column_names)
