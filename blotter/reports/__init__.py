"""Reports beyond the two gold tables: breakdowns, trends, outcome histories, maps and estimates."""
