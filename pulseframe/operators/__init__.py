"""DataFrame operators: metric tables, quality rules, rollups and analyses."""
