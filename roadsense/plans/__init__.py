"""Named end-to-end jobs: each takes a session and a folder of input tables
(or landed files) and returns its result as a DataFrame."""
