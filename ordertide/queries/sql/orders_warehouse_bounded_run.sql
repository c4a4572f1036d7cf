SELECT stored.* FROM loaded_tables WHERE job = 'bounded' AND written
