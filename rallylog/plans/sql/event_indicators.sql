SELECT * EXCLUDE (serve_number) FROM serve_number
