"""The gold table and the reports on revenue, fares, demand and cabs."""
