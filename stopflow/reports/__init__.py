"""Feed health reports covering received, rejected and missing data."""
