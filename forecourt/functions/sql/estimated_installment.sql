round(round($1 * 0.0025::DOUBLE * pow(1.0025, 108) / (pow(1.0025, 108) - 1), 2))::BIGINT
