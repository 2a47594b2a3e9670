"""File and database readers and writers."""
