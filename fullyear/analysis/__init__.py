"""Reports and checks on sales lines, the panel and estimates, as DataFrame transformations."""
