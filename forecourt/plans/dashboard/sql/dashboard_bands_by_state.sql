SELECT * FROM $heat_map(state)
