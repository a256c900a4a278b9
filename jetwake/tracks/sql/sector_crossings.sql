SELECT row_id, sector_id, entry_time, exit_time, points FROM crossings
