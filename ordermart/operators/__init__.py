"""DataFrame -> DataFrame operators: rollups, dimensions, facts and reports."""
