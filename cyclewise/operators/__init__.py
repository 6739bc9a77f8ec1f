"""DataFrame -> DataFrame analytics over normalised trips and station states."""
