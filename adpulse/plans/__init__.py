"""Jobs: each public function takes DataFrames (or paths) and returns a DataFrame."""
