"""Sales analyses beyond the dashboard: trends, product rankings, association rules and sketches."""
