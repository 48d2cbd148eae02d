"""Jobs that modify a :class:`closebell.Store`. Each writes new files, commits them atomically and logs a report."""
