"""Monthly scorecards of results against targets: calculation, views and validation."""
