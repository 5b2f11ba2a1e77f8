"""Reports on clean trips. Each report aggregates before ranking, joining or windowing."""
