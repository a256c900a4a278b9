"""Track point jobs. They take raw rows with a unique ``row_id`` and clean them without shuffling the tracks."""
