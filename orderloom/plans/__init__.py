"""The batch pipeline: land the CSV files, run the five loads and publish them atomically."""
