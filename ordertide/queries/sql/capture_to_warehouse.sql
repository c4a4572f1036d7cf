SELECT stored.* FROM loaded_tables WHERE job = 'feed'
