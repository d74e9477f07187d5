"""Complete jobs: each takes a session and the folder of the listening tables
and returns the job's result as a DataFrame."""
