"""Goal tracking: the indicator catalogue, weighted assignments and monthly targets."""
