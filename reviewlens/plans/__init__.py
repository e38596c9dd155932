"""Plan shapes (ordered running sums), end-to-end jobs and the named queries."""
