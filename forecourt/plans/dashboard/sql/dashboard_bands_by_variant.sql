SELECT * FROM $heat_map(variant)
