"""Jobs: each takes a Spark session and a data folder and returns a DataFrame."""
