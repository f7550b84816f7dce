"""Table definitions and the jobs that rebuild, validate and publish them."""
