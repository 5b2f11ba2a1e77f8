SELECT * REPLACE (nullif(store_and_fwd_flag, '') AS store_and_fwd_flag) FROM (${clean_trips})
