"""Plans: cleaning pipelines, the sales star, reports, integrity checks and the warehouse build."""
