SELECT * FROM extract_raw_layer
