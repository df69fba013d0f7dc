"""Decision trees, forests and boosters, grown level by level from aggregated histograms."""
