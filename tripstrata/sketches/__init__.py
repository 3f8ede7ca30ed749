"""Low-cost approximations with known error bounds: quantiles, distinct counts, frequent routes and samples."""
