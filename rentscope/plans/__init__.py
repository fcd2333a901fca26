"""End-to-end jobs. Each public function takes a session and the folder holding the input
tables (plus its own parameters) and returns a DataFrame; jobs that store results write
them under the session's shared work folder."""
