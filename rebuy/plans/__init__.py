"""Jobs of (spark, folder) that compose the operators into the end-to-end work."""
