"""Jobs that run operators and publish the results to a folder."""
