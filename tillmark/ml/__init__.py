"""Linear regression and nearest-neighbour classification over distributed data."""
