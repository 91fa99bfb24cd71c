"""DataFrame-to-DataFrame operators of the bronze, silver, gold and feature layers."""
