"""Graph jobs over linked records, adjacent grid cells and routes between zones."""
