SELECT stored.*, data ->> 'channel' AS channel FROM loaded_tables WHERE job = 'stream'
