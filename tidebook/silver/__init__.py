"""Silver layer: cleaned dimension and fact tables built from the landing tables."""
