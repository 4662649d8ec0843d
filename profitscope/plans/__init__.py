"""Query plans over a landing folder of raw sources, and the composite jobs."""
