"""Player directory, season totals and history jobs."""
