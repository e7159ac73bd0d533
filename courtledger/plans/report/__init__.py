"""Build and publish the match report: team totals and leading players per game."""
