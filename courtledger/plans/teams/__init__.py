"""Team standings, records and ratings."""
