"""Sources: line tables, text files, key/value and comma lines, and database tables."""
