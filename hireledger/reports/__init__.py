"""Location, fleet and customer reports that supplement the five published tables."""
